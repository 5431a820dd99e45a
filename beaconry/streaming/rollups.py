"""Streaming rollups that support out-of-order and arbitrarily late data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from beaconry.analytics import position_rollups, ranking, status_rollups
from beaconry.functions.time import UNBOUNDED_SPAN, Span
from beaconry.plans import catalog
from beaconry.plans.tables import DAILY, Rollup, Table
from beaconry.plans.warehouse import Warehouse
from beaconry.sources import access_log
from beaconry.storage.table import StoredTable
from beaconry.streaming.batches import Batch, start


class DownstreamTable(NamedTuple):
    """A table derived from the five-minute rollup, with its ``update(table, rollup, changed_periods)`` callback."""

    table: Table
    update: Callable[[StoredTable, StoredTable, list[Span]], None]


def follow_positions(
    warehouse: Warehouse,
    positions: DataFrame,
    followers: Sequence[DownstreamTable] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the five-minute rollup and the downstream tables in ``followers`` on each batch."""
    rollup_table = warehouse.stored(catalog.POSITIONS_5M)
    updaters = {
        warehouse.stored(downstream.table): downstream.update
        for downstream in followers
    }

    def process_batch(batch: Batch) -> None:
        batch_rollup = position_rollups.positions_5m(batch.rows)
        changed_periods = batch.merge_into(
            rollup_table, batch_rollup, position_rollups.merge_positions_5m
        )
        for table, update in updaters.items():
            update(
                table,
                rollup_table,
                changed_periods if table.exists() else [UNBOUNDED_SPAN],
            )

    stream = positions.select(*position_rollups.POSITIONS_5M_INPUT_COLUMNS)
    return start(
        warehouse,
        catalog.POSITIONS_5M.name,
        stream,
        process_batch,
        every,
        maintains=[rollup_table, *updaters],
    )


def build_downstream_rollup(rollup: Rollup) -> DownstreamTable:
    """Define a rollup of the five-minute rollup. Changed periods are recomputed, so distinct counts stay exact."""
    return DownstreamTable(rollup, partial(_recompute_periods, rollup.build))


def records() -> DownstreamTable:
    """Define the daily records table. Only changed buckets can beat a stored record, so only those are read."""

    def update(
        table: StoredTable, rollup_table: StoredTable, changed_periods: list[Span]
    ) -> None:
        table.upsert(
            ranking.records(rollup_table.read_periods(changed_periods)),
            catalog.RECORDS.keys,
            catalog.RECORDS.on_conflict,
        )

    return DownstreamTable(catalog.RECORDS, update)


def follow_availability(
    warehouse: Warehouse, statuses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains daily availability and delay for each station."""
    uptime_table = warehouse.table("uptime_tallies", DAILY)
    availability_table = warehouse.stored(catalog.ONLINE_RECEIVER_1D)

    def process_batch(batch: Batch) -> None:
        changed_periods = batch.merge_into(
            uptime_table,
            status_rollups.uptime_tallies(batch.rows),
            status_rollups.merge_uptime_tallies,
        )
        _recompute_periods(
            status_rollups.availability,
            availability_table,
            uptime_table,
            changed_periods,
        )

    stream = statuses.select(*status_rollups.UPTIME_INPUT_COLUMNS)
    return start(
        warehouse,
        catalog.ONLINE_RECEIVER_1D.name,
        stream,
        process_batch,
        every,
        maintains=[uptime_table, availability_table],
    )


def get_view_counts_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("access_label_counts", DAILY)


def follow_access_log(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream daily view counts per country, airport, sender and station into :func:`get_view_counts_table`."""

    def process_batch(batch: Batch) -> None:
        batch.merge_into(
            get_view_counts_table(warehouse),
            access_log.count_daily_views(batch.rows),
            access_log.merge_daily_views,
        )

    return start(warehouse, "access_label_counts", lines, process_batch, every)


def _recompute_periods(
    transform: Callable[[DataFrame], DataFrame],
    target: StoredTable,
    source: StoredTable,
    changed: list[Span],
) -> None:
    periods = [span.covering(target.layout.grain) for span in changed]
    target.replace_periods(transform(source.read_periods(periods)), periods)
