"""Entry points for the cluster's job scheduler to refresh the derived tables."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from beaconry.functions.time import DAY, FIVE_MINUTES, HOUR, MINUTE, QUARTER_HOUR
from beaconry.plans import catalog, jobs
from beaconry.plans.concurrency import run_jobs
from beaconry.plans.tables import Table
from beaconry.plans.warehouse import Warehouse


class RefreshGroup(NamedTuple):
    """Tables that are refreshed together, and their recommended refresh interval."""

    every: timedelta
    tables: tuple[Table, ...]


GROUPS = {
    "registries": RefreshGroup(
        DAY, (*jobs.REGISTRY_TABLES, catalog.DEVICE_AUDIT, catalog.DEVICE_OVERVIEW)
    ),
    "elevations": RefreshGroup(10 * MINUTE, (catalog.POSITIONS_WITH_ELEVATION,)),
    "rollups_5m": RefreshGroup(FIVE_MINUTES, (catalog.POSITIONS_5M,)),
    "rollups_15m": RefreshGroup(
        QUARTER_HOUR,
        (
            catalog.STATISTICS_RECEIVER_15M,
            catalog.ORIGINAL_ADDRESS_15M,
            catalog.STATUSES_15M,
        ),
    ),
    "rollups_1h": RefreshGroup(HOUR, (catalog.RECEIVER_SETUP_1H,)),
    "rollups_1d": RefreshGroup(
        DAY,
        (
            catalog.POSITIONS_SENDER_1D,
            catalog.POSITIONS_RECEIVER_1D,
            catalog.ORIGINAL_ADDRESS_1D,
            catalog.STATUSES_RECEIVER_1D,
            catalog.ONLINE_RECEIVER_1D,
        ),
    ),
    "events": RefreshGroup(HOUR, jobs.CHANGE_LOGS),
    "logbook": RefreshGroup(
        FIVE_MINUTES, (catalog.TAKEOFF_EVENTS, catalog.MOVEMENTS, catalog.LOGBOOK)
    ),
    "receivers": RefreshGroup(FIVE_MINUTES, jobs.RECEIVER_TABLES),
    "senders": RefreshGroup(FIVE_MINUTES, jobs.SENDER_TABLES),
    "ranking": RefreshGroup(
        30 * MINUTE, (catalog.RECORDS, catalog.DAILY_SCORES, catalog.LEAGUE_TABLE)
    ),
    "nightly": RefreshGroup(
        DAY,
        (
            catalog.SENDER_QUALITIES,
            catalog.RECEIVER_QUALITIES,
            catalog.CONFLICTING_DEVICES,
            catalog.DUPLICATES,
            catalog.CONFIRMATIONS,
        ),
    ),
    # These have no downstream tables; only charts and dashboards read them.
    "charts_15m": RefreshGroup(
        QUARTER_HOUR,
        (
            catalog.STATISTICS_SENDER_15M,
            catalog.STATISTICS_DST_CALL_15M,
            catalog.RADIAL_15M,
            catalog.RELATIVE_BEARING_15M,
        ),
    ),
    "charts_1d": RefreshGroup(
        DAY, (catalog.STATUSES_1D, catalog.STATUSES_SENDER_1D, catalog.SENDER_SKETCHES)
    ),
    "listings": RefreshGroup(HOUR, tuple(catalog.LISTINGS.values())),
}


def refresh_groups(warehouse: Warehouse, *groups: str) -> jobs.WriteResults:
    """Refresh the named groups (all by default) up to the warehouse's ``as_of``.

    A table's first run processes the full history. Later runs are incremental and include all late-arriving data.
    Each table checkpoints its completed run, so a retry does only the remaining work. Missing static tables
    are also loaded.
    """
    loads = {
        table: partial(table.refresh, warehouse)
        for table in warehouse.missing(*jobs.STATIC_TABLES)
    }
    return warehouse.catch_up(
        *(table for group in groups or GROUPS for table in GROUPS[group].tables),
        also=loads,
    )


def deliver(
    warehouse: Warehouse, batch_id: int, positions: DataFrame, statuses: DataFrame
) -> None:
    """Append a batch of rows to the stored feeds unchanged, regardless of their timestamps.

    Batch IDs must increase. Feeds that already contain the batch are skipped, so the call is idempotent.
    """
    append_jobs = {
        feed: partial(feed.deliver, warehouse, df, {"last_taken_in": batch_id})
        for feed, df in [(catalog.POSITIONS, positions), (catalog.STATUSES, statuses)]
        if warehouse.stored(feed).progress().get("last_taken_in", batch_id - 1)
        < batch_id
    }
    run_jobs(warehouse.spark, append_jobs)


def take_in(
    warehouse: Warehouse, batch_id: int, positions: DataFrame, statuses: DataFrame
) -> jobs.WriteResults:
    """Ingest a batch with :func:`deliver`, then refresh all groups."""
    deliver(warehouse, batch_id, positions, statuses)
    return refresh_groups(warehouse)
