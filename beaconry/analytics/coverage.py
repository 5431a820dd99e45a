"""Analyse station coverage: reception range, direction and latency."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from beaconry.functions.beacons import (
    COORDINATES,
    FROM_AIRCRAFT,
    FROM_KNOWN_AIRCRAFT,
    FROM_STATION,
    HAS_LOCATION,
    NOT_ANONYMOUS,
)
from beaconry.functions.geo import Point, sphere_distance
from beaconry.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    bucket,
    elapsed_micros,
    timestamp_literal,
    to_micros,
    utc_date,
)
from beaconry.operators.relational import (
    aggregate,
    skew_join,
    max_by_exprs,
    min_by_exprs,
    union_all,
)
from beaconry.operators.sequences import asof_join, with_context, with_overlap
from beaconry.storage.scratch import materialize

SECTOR_DEGREES = 30
CELLS_PER_DEGREE = 16
MIN_OUTAGE = HOUR

# Burst thresholds: minimum reception count, minimum delay per reception and maximum gap between receptions.
BURST_MIN_MESSAGES = 5
BURST_MIN_DELAY = MINUTE
BURST_MAX_GAP = 2 * SECOND

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14
SKETCH_PERIODS = (7, 31)

_STATION = Point.of("station")
_SENDER = Point.of("location")


def build_polar_diagrams(radials: DataFrame, relative_bearings: DataFrame) -> DataFrame:
    """Return all twelve sectors for every station and aircraft, so that blind spots appear as empty sectors."""
    metrics = ("distance", "normalized_quality", "messages")
    directions = union_all(
        [
            radials.selectExpr(
                "'receiver' AS side",
                "receiver AS name",
                "radial AS sector",
                "src_call AS partner",
                *metrics,
            ),
            relative_bearings.selectExpr(
                "'sender' AS side",
                "src_call AS name",
                "relative_bearing AS sector",
                "receiver AS partner",
                *metrics,
            ),
        ]
    )
    sector_stats = aggregate(
        directions.filter("sector >= 0"),
        ["side", "name", "sector"],
        """struct(max(distance) AS distance, max(normalized_quality) AS normalized_quality,
                  sum(messages) AS messages, count(DISTINCT partner) AS partners) AS best""",
    )
    diagrams = aggregate(
        sector_stats,
        ["side", "name"],
        "map_from_entries(collect_list(struct(sector, best))) AS twelve",
    )
    return (
        diagrams.selectExpr(
            "*", f"explode(sequence(0, 359, {SECTOR_DEGREES})) AS sector"
        )
        .selectExpr("side", "name", "sector", "try_element_at(twelve, sector) AS best")
        .selectExpr(
            "* EXCEPT (best)",
            "best.distance",
            "best.normalized_quality",
            "coalesce(best.messages, 0) AS messages",
            "coalesce(best.partners, 0) AS partners",
        )
    )


def detect_data_bursts(positions: DataFrame) -> DataFrame:
    """Detect bursts in which a station delivered many delayed beacons at once.

    Receptions in the same ``tick``, a time bucket of ``BURST_MAX_GAP``, always belong to the same burst.
    Only the buckets therefore need sorting, regardless of how many receptions a burst contains.
    """
    delay = elapsed_micros("receiver_ts", "ts")
    tick_keys = ["receiver", "tick"]
    time_aggs = ("min(ts_first) AS ts_first", "max(ts_last) AS ts_last")
    delayed = aggregate(
        positions.filter(f"{FROM_AIRCRAFT} AND {delay} > {to_micros(BURST_MIN_DELAY)}"),
        ["receiver", f"{bucket('ts', BURST_MAX_GAP)} AS tick", "src_call"],
        "min(ts) AS ts_first",
        "max(ts) AS ts_last",
        "count(*) AS messages",
        f"max({delay}) AS delay",
    )
    df, window = with_overlap(
        aggregate(delayed, tick_keys, *time_aggs), ["receiver"], "tick", BURST_MAX_GAP
    )
    continues_burst = f"{elapsed_micros(f'lag(ts_last) OVER {window}', 'ts_first')} <= {to_micros(BURST_MAX_GAP)}"
    ticks = (
        df.selectExpr("*", f"({continues_burst}) IS NOT TRUE AS opens")
        .filter("own")
        .selectExpr(*tick_keys, "opens", f"{bucket('tick', DAY)} AS slice")
    )

    df, window = with_context(ticks, ["receiver"], ["tick"], latest_where="opens")
    bursts = df.selectExpr(
        *tick_keys, "own", f"last(IF(opens, tick, NULL), true) OVER {window} AS burst"
    ).filter("own")
    return (
        aggregate(
            skew_join(delayed, bursts, tick_keys, "inner"),
            ["receiver", "burst"],
            *time_aggs,
            "sum(messages) AS messages",
            "count(DISTINCT src_call) AS senders",
            "max(delay) / 1000000 AS delay_max_s",
        )
        .filter(f"messages >= {BURST_MIN_MESSAGES}")
        .drop("burst")
    )


def get_reported_locations(positions: DataFrame) -> DataFrame:
    """Return one self-reported location per station (``receiver``) and timestamp."""
    beacons = positions.filter(f"{FROM_STATION} AND {HAS_LOCATION}").selectExpr(
        "src_call AS receiver", "ts", *COORDINATES
    )
    return aggregate(beacons, ["receiver", "ts"], *max_by_exprs(["lon", "lat"]))


def compute_reception_distances(positions: DataFrame) -> DataFrame:
    """Return each reception's reported distance and the distance computed from the station's last known location."""
    receptions = positions.filter(f"{FROM_AIRCRAFT} AND {HAS_LOCATION}").selectExpr(
        "ts", "src_call", "receiver", "distance AS reported_distance", "location"
    )
    return asof_join(
        receptions, get_reported_locations(positions), "receiver", "ts", "station"
    ).selectExpr(
        "* EXCEPT (location, station)",
        "station.ts AS station_ts",
        f"{sphere_distance(_STATION, _SENDER)} AS distance",
    )


def build_coverage_map(positions: DataFrame) -> DataFrame:
    """Compute traffic, minimum altitude and single-station coverage for each grid cell.

    A beacon is identified by sender and timestamp, however many stations received it. Distinct counts
    use multi-stage aggregation, so a hot cell is reduced before it is shuffled to a single task.
    """
    cell_keys = ["cell_x", "cell_y"]
    receptions = positions.filter(
        f"{FROM_AIRCRAFT} AND {NOT_ANONYMOUS} AND plausibility = 0 AND receiver_ts IS NOT NULL"
        " AND location.lon BETWEEN -180 AND 180 AND location.lat BETWEEN -90 AND 90"
    ).selectExpr(
        "*",
        f"int(floor(location.lon * {CELLS_PER_DEGREE})) AS cell_x",
        f"int(floor(location.lat * {CELLS_PER_DEGREE})) AS cell_y",
    )
    beacons = aggregate(
        receptions,
        [*cell_keys, "src_call", "receiver_ts"],
        "count(*) AS messages",
        "min(receiver) = max(receiver) AS is_single",
        "min(altitude) AS altitude",
    )
    traffic = aggregate(
        beacons,
        cell_keys,
        "sum(messages) AS messages",
        "count(DISTINCT src_call) AS senders",
        "count(*) AS beacons",
        "count_if(is_single) AS single_beacons",
        "min(altitude) AS altitude_min",
    )
    stations = aggregate(
        receptions,
        [*cell_keys, "receiver"],
        "count(DISTINCT src_call, receiver_ts) AS heard",
    )
    top_stations = aggregate(
        stations,
        cell_keys,
        "count(*) AS receivers",
        *min_by_exprs(["-heard", "receiver"], "receiver", "heard"),
    )
    return traffic.join(top_stations, cell_keys).selectExpr(
        *cell_keys,
        "messages",
        "senders",
        "receivers",
        "beacons",
        "single_beacons",
        "receiver AS best_receiver",
        "heard AS best_beacons",
        "altitude_min",
    )


def detect_outages(
    positions: DataFrame, statuses: DataFrame, as_of: datetime
) -> DataFrame:
    """Detect gaps of an hour or more in a station's own beacons, and count the receptions it relayed during each.

    An outage cannot fit inside an hourly bucket, so only each hour's first and last heartbeats need sorting.
    """
    now = timestamp_literal(as_of)
    is_heartbeat = f"{FROM_STATION} AND ts < {now}"
    heartbeats = union_all(
        feed.filter(is_heartbeat).select("src_call", "ts")
        for feed in (positions, statuses)
    )
    hourly = aggregate(
        heartbeats,
        ["src_call", bucket("ts", MIN_OUTAGE)],
        "min(ts) AS first",
        "max(ts) AS ts_start",
    )
    next_heartbeat = "lead(first) OVER (PARTITION BY src_call ORDER BY first)"
    gaps = hourly.selectExpr(
        "src_call", "ts_start", f"coalesce({next_heartbeat}, {now}) AS ts_end"
    )
    gaps = materialize(
        gaps.filter(
            f"{elapsed_micros('ts_start', 'ts_end')} >= {to_micros(MIN_OUTAGE)}"
        )
    )

    gap_days = gaps.selectExpr(
        "*", f"explode(sequence({utc_date('ts_start')}, {utc_date('ts_end')})) AS day"
    )
    relayed = positions.filter(FROM_AIRCRAFT).selectExpr(
        "receiver AS src_call", "ts", f"{utc_date('ts')} AS day"
    )
    gap_receptions = skew_join(relayed, gap_days, ["src_call", "day"], "inner").filter(
        "ts > ts_start AND ts < ts_end"
    )
    counts = aggregate(
        gap_receptions, ["src_call", "ts_start"], "count(*) AS receptions"
    )
    return gaps.join(counts, ["src_call", "ts_start"], "left").selectExpr(
        *gaps.columns,
        f"{elapsed_micros('ts_start', 'ts_end')} / 1e6D AS duration_s",
        f"ts_end = {now} AS is_open",
        "coalesce(receptions, 0) AS receptions",
    )


def sender_sketches(positions: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the aircraft received by each station per day."""
    return aggregate(
        positions.filter(FROM_KNOWN_AIRCRAFT),
        [f"{bucket('ts', DAY)} AS ts", "receiver"],
        "count(*) AS messages",
        f"hll_sketch_agg(xxhash64(src_call), {SKETCH_BITS}) AS sketch",
    )


def estimate_distinct_senders(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct aircraft per station for each day and its trailing week and month."""

    def rolling_expr(days: int) -> str:
        window = f"PARTITION BY receiver ORDER BY unix_date(day) RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW"
        return f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({window})) AS senders_{days}d"

    return sketches.selectExpr("*", f"{utc_date('ts')} AS day").selectExpr(
        "receiver",
        "day",
        "messages",
        "hll_sketch_estimate(sketch) AS senders_1d",
        *map(rolling_expr, SKETCH_PERIODS),
    )
