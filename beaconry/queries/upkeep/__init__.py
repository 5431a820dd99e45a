"""Warehouse maintenance: scheduled refreshes, incremental refreshes and backfills."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from beaconry.functions.beacons import COORDINATES
from beaconry.functions.time import UNBOUNDED_SPAN, Span
from beaconry.operators.relational import union_all
from beaconry.plans import catalog, jobs, schedule
from beaconry.plans.tables import Table
from beaconry.plans.warehouse import Warehouse
from beaconry.queries.sandbox import DEFAULT_AS_OF, create_sandbox_warehouse
from beaconry.sources.inputs import read_input
from beaconry.storage.scratch import create_scratch_folder

MAIN_TABLES = (
    catalog.POSITIONS_5M,
    *jobs.CHANGE_LOGS,
    catalog.TAKEOFF_EVENTS,
    catalog.LOGBOOK,
    catalog.CONFIRMATIONS,
    catalog.RECORDS,
    catalog.DAILY_SCORES,
    catalog.LEAGUE_TABLE,
    catalog.SENDER_QUALITIES,
    catalog.RECEIVER_QUALITIES,
    catalog.DUPLICATES,
    catalog.SENDERS_JOINED,
    catalog.RECEIVERS_JOINED,
)

# Two minutes into a bucket, so the second batch has to update a partially aggregated bucket, hour and day.
DEFAULT_CUTOFF = datetime(2025, 5, 9, 12, 2, tzinfo=UTC)
# The column summed as a control total for each incrementally refreshed table.
TOTALLED_COLUMNS = {
    catalog.POSITIONS_WITH_ELEVATION: "elevation",
    catalog.POSITIONS_5M: "messages",
    catalog.DUPLICATES: "messages",
    **dict.fromkeys(jobs.CHANGE_LOGS, "event"),
    catalog.RECORDS: "distance_min",
    catalog.DAILY_SCORES: "distance_max",
    catalog.LEAGUE_TABLE: "points",
    catalog.SENDERS_JOINED: "records_distance_max",
    catalog.RECEIVERS_JOINED: "range_m",
}


def scheduled_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the job groups for the main tables against an empty warehouse and return those tables' row counts."""
    warehouse = create_sandbox_warehouse(spark, data_dir, as_of)
    group_names = [
        name
        for name, group in schedule.GROUPS.items()
        if set(group.tables) & set(MAIN_TABLES)
    ]
    schedule.refresh_groups(warehouse, *group_names)
    return warehouse.row_counts(*MAIN_TABLES)


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Process the beacons in two batches split at ``cutoff`` and return each table's row count and control total."""
    warehouse_dir = create_scratch_folder(spark)
    feed_dfs = [
        read_input(spark, data_dir, feed.name)
        for feed in (catalog.POSITIONS, catalog.STATUSES)
    ]
    for batch_id, (batch_span, batch_as_of) in enumerate(
        [(Span(end=cutoff), cutoff), (Span(cutoff), as_of)]
    ):
        warehouse = Warehouse(spark, data_dir, warehouse_dir, batch_as_of)
        schedule.take_in(
            warehouse,
            batch_id,
            *(df.filter(batch_span.condition("ts")) for df in feed_dfs),
        )

    def summarize_table(table: Table, column: str) -> DataFrame:
        name = (
            "fill_elevations"
            if table is catalog.POSITIONS_WITH_ELEVATION
            else table.name
        )
        agg_exprs = (
            "count(*) AS row_count",
            f"coalesce(double(sum({column})), 0) AS total",
        )
        return (
            warehouse.stored(table)
            .read()
            .selectExpr(f"'{name}' AS table_name", *agg_exprs)
        )

    return union_all(
        summarize_table(table, column) for table, column in TOTALLED_COLUMNS.items()
    )


def fill_elevations(
    spark: SparkSession,
    data_dir: str,
    span: Span = UNBOUNDED_SPAN,
    step: timedelta | None = None,
) -> DataFrame:
    """Backfill missing terrain elevations in a stored copy of the positions, in a single step by default."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    positions_table = warehouse.stored(catalog.POSITIONS)
    positions_table.replace(
        positions_table.layout.gathered(warehouse.read(catalog.POSITIONS))
    )
    jobs.fill_elevations(warehouse, span, step)
    return positions_table.read().selectExpr(
        "ts", "src_call", "receiver", *COORDINATES, "elevation"
    )
