"""Use position data to detect devices that share a callsign and close encounters between aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beaconry.analytics.takeoffs import MAX_GAP, MAX_STEP_M
from beaconry.functions.beacons import FROM_AIRCRAFT, NOT_ANONYMOUS
from beaconry.functions.geo import DEFAULT_POINT, Point, to_cartesian, sphere_distance
from beaconry.functions.time import DAY, FIVE_MINUTES, SECOND, bucket, to_micros
from beaconry.operators.clustering import cluster_tracks
from beaconry.operators.proximity import find_nearby_pairs
from beaconry.operators.relational import aggregate, evaluate_once, min_by_exprs
from beaconry.operators.sequences import running_total
from beaconry.storage.scratch import stage

# Tracks with fewer distinct timestamps than this are treated as reception errors.
TRACK_MIN_TIMES = 3

# Two points form a contact if their time gap, distance and altitude difference are all below these limits.
CONTACT_GAP = 30 * SECOND
CONTACT_M = 500
CONTACT_FEET = 500
# Maximum gap (inclusive) between consecutive contacts in the same encounter.
ENCOUNTER_MAX_GAP = FIVE_MINUTES

_IS_VALID_POSITION = f"""{FROM_AIRCRAFT} AND {NOT_ANONYMOUS} AND receiver_ts IS NOT NULL
    AND location.lon BETWEEN -180 AND 180 AND location.lat BETWEEN -90 AND 90"""


def build_tracks(positions: DataFrame) -> DataFrame:
    """Cluster each sender's error-free points by time and distance, and return the time range of each ``track``."""
    points = positions.filter(
        f"{_IS_VALID_POSITION} AND coalesce(error, 0) = 0"
    ).select("src_call", "receiver_ts", "location.*")
    return aggregate(
        cluster_tracks(points, "src_call", "receiver_ts", MAX_STEP_M, MAX_GAP),
        ["src_call", "cluster AS track"],
        "min(receiver_ts) AS ts_first",
        "max(receiver_ts) AS ts_last",
        "count(DISTINCT receiver_ts) AS times",
    ).filter(f"times >= {TRACK_MIN_TIMES}")


def find_concurrent_senders(positions: DataFrame) -> DataFrame:
    """Count each sender's concurrent tracks and the minimum number of ``devices`` needed to produce them."""
    boundaries = stage(build_tracks(positions)).selectExpr(
        "src_call", "track", "stack(2, ts_first, false, ts_last, true) AS (ts, is_end)"
    )
    # Track intervals include both endpoints, so starts sort before ends at the same timestamp.
    for name, increment_expr in [
        ("started", "int(NOT is_end)"),
        ("ended", "int(is_end)"),
    ]:
        running_counts = running_total(
            boundaries,
            ["src_call"],
            bucket("ts", DAY),
            ["ts", "is_end", "track"],
            increment_expr,
        )
        boundaries = running_counts.withColumnRenamed("running", name).drop("total")
    track_overlaps = aggregate(
        boundaries,
        ["src_call", "track"],
        "min(ts) AS ts_first",
        "max(started - ended) FILTER (WHERE NOT is_end) AS active",
        "max(started) - min(ended) - 1 AS others",
    )
    return aggregate(
        track_overlaps,
        ["src_call"],
        "count(*) AS tracks",
        "count_if(others > 0) AS conflicting_tracks",
        "max(active) AS devices",
        "min(ts_first) FILTER (WHERE active > 1) AS first_conflict",
    )


def detect_encounters(positions: DataFrame) -> DataFrame:
    """Sessionize contacts between moving aircraft into encounters, with minimum distance and altitude difference.

    Contacts are aggregated map-side by aircraft pair and five-minute bucket, so individual contacts are never shuffled.
    """
    moving_positions = positions.filter(
        f"{_IS_VALID_POSITION} AND plausibility = 0 AND speed > 0 AND altitude IS NOT NULL"
    )
    first_reception_exprs = min_by_exprs(
        ["ts", "lon", "lat", "altitude"], "lon", "lat", "altitude"
    )
    points = aggregate(
        moving_positions.selectExpr("*", "location.*"),
        ["receiver_ts", "src_call"],
        *first_reception_exprs,
    ).selectExpr(
        "src_call",
        "lon",
        "lat",
        "unix_micros(receiver_ts) AS moment",
        "bigint(altitude) AS feet",
        *(
            f"{value} AS {axis}"
            for axis, value in zip("xyz", to_cartesian(DEFAULT_POINT))
        ),
    )
    tolerances = {
        "moment": to_micros(CONTACT_GAP) - 1,
        "feet": CONTACT_FEET - 1,
    } | dict.fromkeys("xyz", CONTACT_M + 1)
    contacts = find_nearby_pairs(stage(points), "src_call", tolerances).selectExpr(
        "a.src_call AS src_call1",
        "b.src_call AS src_call2",
        "least(a.moment, b.moment) AS moment",
        "int(abs(a.feet - b.feet)) AS altitude_gap",
        evaluate_once(distance=sphere_distance(Point.of("a"), Point.of("b"))),
    )

    pair_keys = ["src_call1", "src_call2"]
    max_gap_micros = to_micros(ENCOUNTER_MAX_GAP)
    contact_buckets = aggregate(
        contacts.filter(f"distance < {CONTACT_M}"),
        [*pair_keys, f"moment - pmod(moment, {max_gap_micros})"],
        "min(moment) AS first",
        "max(moment) AS last",
        "count(*) AS contacts",
        "min(distance) AS distance",
        "min(altitude_gap) AS altitude_gap",
    )
    # Window partition size is bounded: each pair has at most one row per time bucket.
    window = f"(PARTITION BY {', '.join(pair_keys)} ORDER BY first)"
    sessionized_df = contact_buckets.selectExpr(
        "*", f"first - lag(last) OVER {window} > {max_gap_micros} AS is_new"
    ).selectExpr("*", f"count_if(is_new) OVER {window} AS encounter")
    return aggregate(
        sessionized_df,
        [*pair_keys, "encounter"],
        "timestamp_micros(min(first)) AS ts_first",
        "timestamp_micros(max(last)) AS ts_last",
        "sum(contacts) AS contacts",
        "min(distance) AS distance_min",
        "min(altitude_gap) AS altitude_gap_min",
    ).drop("encounter")
