"""Streaming jobs that detect change events and maintain change logs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from beaconry.plans.change_log import ChangeLog
from beaconry.plans.warehouse import Warehouse
from beaconry.streaming.batches import Batch, start


def follow_changes(
    warehouse: Warehouse, feed_df: DataFrame, log: ChangeLog, every: str | None = None
) -> StreamingQuery:
    """Incrementally update a change log from a feed whose micro-batches must arrive in ``ts`` order.

    The detector's state never expires, so a change is detected no matter how long its source was inactive.
    """

    def process_batch(batch: Batch) -> None:
        if not batch.is_in(log.memory(warehouse)):
            log.absorb(warehouse, batch.rows, batch.receipt)

    return start(
        warehouse,
        log.name,
        feed_df.select(*log.reads),
        process_batch,
        every,
        maintains=[warehouse.stored(log)],
    )


def follow_changes_in_any_order(
    warehouse: Warehouse, feed_df: DataFrame, log: ChangeLog, every: str | None = None
) -> StreamingQuery:
    """Incrementally update a change log from a feed with arbitrarily late rows, e.g. from alternating servers.

    A late row can add, move or invalidate events. Its key is reprocessed from the last resume point before it,
    so the stream stores the relevant input rows in a history table. Batches without late rows do not reread them.
    A log previously updated by :func:`follow_changes` lacks this history and is rejected.
    """
    history_table = log.history(warehouse)

    def process_batch(batch: Batch) -> None:
        if not replace(batch, number=batch.number - 1).is_in(history_table):
            raise ValueError(
                f"{log.name} has taken in rows without keeping them; build it anew in another store"
            )
        batch.append_to(history_table, batch.rows)
        if not batch.is_in(log.memory(warehouse)):
            log.absorb_any(warehouse, batch.rows, batch.receipt)

    filtered_df = feed_df.filter(log.concerns).select(*log.reads)
    return start(
        warehouse,
        log.name,
        filtered_df,
        process_batch,
        every,
        maintains=[warehouse.stored(log), history_table],
    )
