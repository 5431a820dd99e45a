"""Ingest late-arriving rows into a populated store, and report the changes per sender and receiver."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from beaconry.operators.differences import CHANGE_TYPES, classify_changes
from beaconry.operators.relational import aggregate, union_all
from beaconry.plans import catalog, jobs, schedule
from beaconry.plans.tables import Table
from beaconry.plans.warehouse import Warehouse


class History(NamedTuple):
    """A table in which one row can affect weeks of later rows. The first of its ``keys`` is the name column."""

    table: Table
    keys: tuple[str, ...]


HISTORIES = {
    **{log.name: History(log, log.keys) for log in jobs.CHANGE_LOGS},
    "flight_logbook": History(catalog.LOGBOOK, ("src_call", "event_ts")),
    "senders_latest": History(catalog.SENDERS, ("src_call",)),
    "receivers_latest": History(catalog.RECEIVERS, ("src_call",)),
    "receiver_ranking": History(catalog.LEAGUE_TABLE, ("receiver", "ts")),
}


def update_histories(warehouse: Warehouse) -> jobs.WriteResults:
    """Apply pending deliveries to the ``HISTORIES`` and their stored upstream tables."""
    return warehouse.catch_up(
        catalog.NATIONALITIES, *(history.table for history in HISTORIES.values())
    )


def repair(
    warehouse: Warehouse,
    delivery_number: int,
    positions: DataFrame,
    statuses: DataFrame,
) -> DataFrame:
    """Ingest late rows and correct the ``HISTORIES``. The store must already contain those tables and the feeds.

    Change logs, flights and latest states are recomputed for the affected names, and the ranking for the affected
    days. Other tables catch up on their next scheduled run. Return the number of rows that this call inserted,
    deleted, updated and left unchanged, per ``table_name`` and ``name``. After a failure, retry with the same
    ``delivery_number``.
    """
    if missing := warehouse.missing(catalog.POSITIONS, catalog.STATUSES):
        raise FileNotFoundError(
            f"late rows need a store that holds {missing[0].name}; ingest it first"
        )
    # Reads are snapshot-isolated, so later writes do not affect these DataFrames.
    before = {
        name: warehouse.stored(table).read() for name, (table, _) in HISTORIES.items()
    }
    schedule.deliver(warehouse, delivery_number, positions, statuses)
    update_histories(warehouse)
    changes_df = union_all(
        classify_changes(before[name], warehouse.stored(table).read(), keys).selectExpr(
            f"'{name}' AS table_name", f"{keys[0]} AS name", "outcome"
        )
        for name, (table, keys) in HISTORIES.items()
    )
    return aggregate(
        changes_df,
        ["table_name", "name"],
        *(f"count_if(outcome = '{kind}') AS {kind}" for kind in CHANGE_TYPES),
    )
