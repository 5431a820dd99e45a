"""Time-bucketed rollups of status heartbeats. ``ts`` is the start of each row's bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beaconry.functions.beacons import (
    FROM_AIRCRAFT,
    FROM_STATION,
    GENERIC_PROTOCOL,
    NOT_ANONYMOUS,
    STATION_PROTOCOL,
    VIA_SERVER,
)
from beaconry.functions.time import (
    DAY,
    FIVE_MINUTES,
    QUARTER_HOUR,
    bucket,
    elapsed_micros,
    to_micros,
)
from beaconry.operators.relational import aggregate, max_by_exprs

_LINK_KEYS = ("src_call", "dst_call", "receiver")
# Feed columns required to compute availability.
UPTIME_INPUT_COLUMNS = ("ts", *_LINK_KEYS, "receiver_ts")

_DAY_BUCKET = f"{bucket('ts', DAY)} AS ts"

# Bitmap of a day's 288 five-minute buckets, stored in 64-bit words. Unlike distinct counts, bitmaps can be merged.
_SLOT_BITMAP_COLUMNS = [f"slots_{word}" for word in range(5)]


def statuses_15m(statuses: DataFrame) -> DataFrame:
    """Aggregate station and aircraft heartbeats into 15-minute buckets, keeping the latest version and platform."""
    return aggregate(
        statuses.filter(
            f"({FROM_AIRCRAFT} OR {STATION_PROTOCOL} OR {GENERIC_PROTOCOL}) AND {NOT_ANONYMOUS}"
        ),
        [f"{bucket('ts', QUARTER_HOUR)} AS ts", *_LINK_KEYS],
        "min(ts) AS ts_first",
        "max(ts) AS ts_last",
        *max_by_exprs(["ts"], "version", "platform"),
        "count(*) AS messages",
    )


def statuses_1d(rollup_15m: DataFrame) -> DataFrame:
    """Aggregate all heartbeats by day. ``ts_first`` and ``ts_last`` are 15-minute bucket start times."""
    return _aggregate_daily(rollup_15m, first="ts", last="ts")


def statuses_sender_1d(rollup_15m: DataFrame) -> DataFrame:
    """Apply :func:`statuses_1d` to aircraft heartbeats only."""
    return statuses_1d(
        rollup_15m.filter(
            f"{FROM_AIRCRAFT} OR ({GENERIC_PROTOCOL} AND NOT {VIA_SERVER})"
        )
    )


def statuses_receiver_1d(rollup_15m: DataFrame) -> DataFrame:
    """Aggregate station heartbeats by day. ``ts_first`` and ``ts_last`` are message timestamps."""
    return _aggregate_daily(
        rollup_15m.filter(FROM_STATION), first="ts_first", last="ts_last"
    )


def single_station_heartbeats(statuses: DataFrame) -> DataFrame:
    """Convert each heartbeat counted by :func:`statuses_receiver_1d` into a single-message rollup row."""
    return statuses.filter(f"{FROM_STATION} AND {NOT_ANONYMOUS}").selectExpr(
        _DAY_BUCKET,
        *_LINK_KEYS,
        "ts AS ts_first",
        "ts AS ts_last",
        "version",
        "platform",
        "1L AS messages",
    )


def _aggregate_daily(rollup_15m: DataFrame, first: str, last: str) -> DataFrame:
    return aggregate(
        rollup_15m,
        [_DAY_BUCKET, *_LINK_KEYS],
        f"min({first}) AS ts_first",
        f"max({last}) AS ts_last",
        "max_by(version, ts) AS version",
        "max_by(platform, ts) AS platform",
        "sum(messages) AS messages",
        "count(*) AS buckets_15m",
    )


def online_receiver_1d(statuses: DataFrame) -> DataFrame:
    """Compute the number of active five-minute buckets and the mean delivery latency per station and day."""
    return availability(uptime_tallies(statuses))


def uptime_tallies(statuses: DataFrame) -> DataFrame:
    """Compute the fixed-size, mergeable daily aggregates used by :func:`availability`."""
    slot_index = (
        f"int(pmod(unix_micros(ts), {to_micros(DAY)}) DIV {to_micros(FIVE_MINUTES)})"
    )
    heartbeats = statuses.filter(FROM_STATION).selectExpr(
        _DAY_BUCKET,
        "src_call",
        "1L AS messages",
        "IF(receiver_ts IS NULL, 0L, 1L) AS timed_messages",
        f"double({elapsed_micros('receiver_ts', 'ts')}) AS delay_micros",
        *(
            f"IF({slot_index} DIV 64 = {i}, shiftleft(1L, {slot_index} % 64), 0L) AS {column}"
            for i, column in enumerate(_SLOT_BITMAP_COLUMNS)
        ),
    )
    return merge_uptime_tallies(heartbeats)


def merge_uptime_tallies(uptime_stats: DataFrame) -> DataFrame:
    sum_exprs = [
        f"sum({column}) AS {column}"
        for column in ("messages", "timed_messages", "delay_micros")
    ]
    return aggregate(
        uptime_stats,
        ["ts", "src_call"],
        *sum_exprs,
        *(f"bit_or({column}) AS {column}" for column in _SLOT_BITMAP_COLUMNS),
    )


def availability(uptime_stats: DataFrame) -> DataFrame:
    return uptime_stats.selectExpr(
        "ts",
        "src_call",
        "messages",
        f"bigint({' + '.join(f'bit_count({column})' for column in _SLOT_BITMAP_COLUMNS)}) AS buckets_5m",
        "try_divide(delay_micros, timed_messages) / 1000000 AS latency_s",
    )
