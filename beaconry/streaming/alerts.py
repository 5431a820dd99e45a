"""Emit alerts when a station goes offline or stops receiving aircraft, and when it recovers.

Inactivity produces no rows to trigger on, so each station's health checks (the ``light`` column) are tracked in
Spark's state store with event-time timeouts. Before the shuffle, every task pre-aggregates its rows to the first
and last activity per station, check and hour, so even the busiest station sends only a few rows to its state.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import timedelta
from itertools import batched
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from beaconry.functions.beacons import FROM_KNOWN_AIRCRAFT, FROM_STATION
from beaconry.functions.time import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    WEEK,
    to_micros,
    shift_timestamp,
)
from beaconry.operators.relational import union_all
from beaconry.plans.tables import DAILY
from beaconry.plans.warehouse import Warehouse
from beaconry.shipping import ship_package
from beaconry.storage.table import StoredTable
from beaconry.streaming.batches import Batch, start
from beaconry.streaming.clock import Clock

NAME = "receiver_alerts"
# Columns read from each feed.
INPUTS = {
    "positions": ("ts", "src_call", "dst_call", "receiver", "address"),
    "statuses": ("ts", "src_call", "dst_call", "receiver"),
}


class HealthCheck(NamedTuple):
    """A healthy state and ascending (inactivity threshold, state) pairs. Thresholds must be at least an hour."""

    good: str
    silences: tuple[tuple[timedelta, str], ...]


HEALTH_CHECKS = {
    "alive": HealthCheck("ONLINE", ((HOUR, "OFFLINE"),)),
    "sighted": HealthCheck("GOOD", ((3 * DAY, "WARNING"), (WEEK, "BLIND"))),
}

# Resolution of watermarks and timeouts. A timeout fires only once the watermark is strictly past it.
_TICK = timedelta(milliseconds=1)
_BATCHES_PER_CHUNK = 50
_ACTIVITY_SPAN_SCHEMA = pa.schema(
    {
        "station": pa.string(),
        "light": pa.string(),
        "first": pa.int64(),
        "last": pa.int64(),
    }
)


def alerts(warehouse: Warehouse) -> StoredTable:
    """Return the table of state transitions per ``station`` and health check (``light``).

    Each row holds the transition time ``ts``, the new ``state`` and the previous activity time ``last_sign``.
    """
    return warehouse.table(NAME, DAILY)


def get_alert_clock(warehouse: Warehouse) -> Clock:
    """Return the stream's clock. Advance it to a time up to which both feeds are complete to emit all due alerts."""
    return Clock(warehouse, NAME)


def start_alert_stream(
    warehouse: Warehouse,
    positions_df: DataFrame,
    statuses_df: DataFrame,
    every: str | None = None,
    watermark_delay: timedelta = FIVE_MINUTES,
) -> StreamingQuery:
    """Start a query that appends each health state transition to :func:`alerts` exactly once.

    Inactivity is reported once event time passes its threshold by ``watermark_delay``. Activity that arrives
    later is still processed but cannot retract an alert: its transitions are timestamped after that alert.
    """
    ship_package(warehouse.spark)
    table = alerts(warehouse)
    ticks_df = (
        get_alert_clock(warehouse)
        .ticks()
        .selectExpr(f"{shift_timestamp('ts', watermark_delay + _TICK)} AS ts")
    )
    station_expr = f"CASE WHEN {FROM_STATION} THEN src_call WHEN {FROM_KNOWN_AIRCRAFT} THEN receiver END AS station"
    check_expr = f"CASE WHEN {FROM_STATION} THEN 'alive' WHEN {FROM_KNOWN_AIRCRAFT} THEN 'sighted' END AS light"
    transitions_df = (
        union_all(
            [
                positions_df.select(*INPUTS["positions"]),
                statuses_df.select(*INPUTS["statuses"]),
                ticks_df,
            ]
        )
        .where("ts IS NOT NULL")
        .selectExpr(
            station_expr,
            check_expr,
            "unix_micros(ts) AS moment",
            f"moment - pmod(moment, {to_micros(HOUR)}) AS hour",
        )
        .mapInArrow(
            _aggregate_activity_spans,
            "station string, light string, first long, last long",
        )
        # Activity rows have a null event time, so the watermark never drops them as late.
        .selectExpr("*", "IF(light IS NULL, timestamp_micros(last), NULL) AS progress")
        .withWatermark("progress", f"{to_micros(watermark_delay)} microseconds")
        .groupBy("station", "light")
        .applyInPandasWithState(
            _update_health_state,
            "station string, light string, moment long, state string, last_sign long",
            "last_sign long, silences_reported int, last_change long",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .selectExpr(
            "station",
            "light",
            "timestamp_micros(moment) AS ts",
            "state",
            "timestamp_micros(last_sign) AS last_sign",
        )
    )

    def process_batch(batch: Batch) -> None:
        if batch.is_in(table):
            # A replayed batch must still be evaluated for the state store to advance.
            batch.rows.write.format("noop").mode("append").save()
        batch.append_to(table, batch.rows)

    return start(
        warehouse, NAME, transitions_df, process_batch, every, maintains=[table]
    )


def _aggregate_activity_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's first and last activity per station, check and hour, and a null-key row with its max time."""
    for chunk in batched(
        (batch for batch in batches if len(batch)), _BATCHES_PER_CHUNK
    ):
        events = pa.Table.from_batches(chunk)
        hourly_groups = events.drop_null().group_by(
            ["station", "light", "hour"], use_threads=False
        )
        activity_spans = hourly_groups.aggregate(
            [("moment", "min"), ("moment", "max")]
        ).drop_columns("hour")
        yield from activity_spans.rename_columns(_ACTIVITY_SPAN_SCHEMA.names).cast(
            _ACTIVITY_SPAN_SCHEMA
        ).to_batches()
        yield pa.RecordBatch.from_pylist(
            [{"last": pc.max(events["moment"]).as_py()}], _ACTIVITY_SPAN_SCHEMA
        )


@dataclass
class _HealthCheckState:
    """State of one health check for one station. All times are epoch microseconds."""

    light: HealthCheck
    last_sign: int | None = None
    silences_reported: int = 0
    last_change: int | None = None
    changes: list[tuple] = field(default_factory=list)

    @property
    def deadline(self) -> int | None:
        pending_thresholds = self.light.silences[self.silences_reported :]
        return (
            self.last_sign + to_micros(pending_thresholds[0][0])
            if pending_thresholds and self.last_sign is not None
            else None
        )

    def wait(self, until: int) -> None:
        while self.deadline is not None and self.deadline <= until:
            self._change(self.deadline, self.light.silences[self.silences_reported][1])
            self.silences_reported += 1

    def see(self, first: int, last: int) -> None:
        if self.last_sign is None or last > self.last_sign:
            self.wait(first)
            if self.last_sign is None or self.silences_reported:
                self._change(first, self.light.good)
            self.last_sign, self.silences_reported = last, 0

    def _change(self, event_time: int, state: str) -> None:
        self.last_change = (
            event_time
            if self.last_change is None or event_time >= self.last_change
            else self.last_change + 1
        )
        self.changes.append((self.last_change, state, self.last_sign))


def _update_health_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    activity_spans = [
        (first, last)
        for pdf in batches
        for first, last in zip(pdf["first"], pdf["last"])
    ]
    if key[1] is None:
        return
    check_state = _HealthCheckState(
        HEALTH_CHECKS[key[1]], *(state.get if state.exists else ())
    )
    tick_micros = to_micros(_TICK)
    for first, last in [] if state.hasTimedOut else sorted(activity_spans):
        check_state.see(int(first), int(last))
    check_state.wait((state.getCurrentWatermarkMs() - 1) * tick_micros)
    state.update(
        (check_state.last_sign, check_state.silences_reported, check_state.last_change)
    )
    if check_state.deadline is not None:
        state.setTimeoutTimestamp(max(-(-check_state.deadline // tick_micros), 1))
    if check_state.changes:
        columns = ["station", "light", "moment", "state", "last_sign"]
        yield pd.DataFrame(
            [(*key, *change) for change in check_state.changes],
            columns=columns,
            dtype=object,
        )
