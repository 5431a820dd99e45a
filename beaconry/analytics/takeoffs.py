"""Detect take-offs and landings in aircraft tracks and match them to airports.

An event is a point at which the speed crosses a threshold. Even codes are take-offs and odd codes are
landings; 0/1, 2/3, 4/5 and 6/7 indicate two, three, four and five connected supporting points, respectively.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from beaconry.functions.beacons import COORDINATES, FROM_AIRCRAFT
from beaconry.functions.geo import (
    DEFAULT_POINT,
    Point,
    feet_to_metres,
    plane_distance_bound,
    sphere_distance,
)
from beaconry.functions.time import (
    FIVE_MINUTES,
    MINUTE,
    SECOND,
    bucket,
    elapsed_micros,
    to_micros,
    epoch_minutes,
    shift_timestamp,
)
from beaconry.operators.nearest import nearest_within
from beaconry.operators.relational import aggregate, evaluate_once, min_by_exprs
from beaconry.operators.sequences import SlicedRows, with_overlap

# The thresholds are 55 and 40 km/h; speeds are reported in knots.
TAKEOFF_KNOTS = 55 / 1.852
LANDING_KNOTS = 40 / 1.852
# Consecutive points are connected if their time gap and distance are both below these limits.
MAX_GAP = 30 * SECOND
MAX_STEP_M = 500
# Points more than two maximum gaps away from an event cannot affect it.
SLICE_OVERLAP = 2 * MAX_GAP

# An event matches an airport if it is within this radius and altitude range.
AIRPORT_RADIUS_M = 2500
BELOW_AIRPORT_M, ABOVE_AIRPORT_M = 100, 200

# Scheduled detection runs at these minutes of each hour, on positions received in the last ten minutes.
RUN_MINUTES = range(7, 60, 5)
RUN_LOOKBACK = 10 * MINUTE

# Position feed columns required for detection.
TRACK_INPUT_COLUMNS = (
    "ts",
    "receiver_ts",
    "src_call",
    "dst_call",
    "aircraft_type",
    "error",
    "speed",
    "course",
    "altitude",
    "location",
)

IS_TRACK_POINT = (
    f"{FROM_AIRCRAFT} AND aircraft_type BETWEEN 1 AND 15 AND receiver_ts IS NOT NULL"
)
IS_TAKEOFF = "event % 2 = 0"
_MEASUREMENT_COLUMNS = ("speed", "course", "altitude", "lon", "lat")
_REPORTED_COLUMNS = ("course", "altitude", "lon", "lat")


def track_points(
    positions: DataFrame, track_keys: Sequence[str] = ("src_call",)
) -> DataFrame:
    """Deduplicate positions by track and beacon timestamp, keeping the reception with the fewest errors.

    ``receptions`` holds the number of rows merged into each point.
    """
    receptions = positions.filter(IS_TRACK_POINT)
    columns = [
        "coalesce(error, 0S) AS error",
        "ts",
        "speed",
        "course",
        "altitude",
        *COORDINATES,
        "1L AS receptions",
    ]
    return merge_track_points(
        receptions.selectExpr(*track_keys, "receiver_ts", *columns), track_keys
    )


def merge_track_points(
    points: DataFrame, track_keys: Sequence[str] = ("src_call",)
) -> DataFrame:
    """Merge and deduplicate track points computed from different parts of the feed."""
    order_exprs = [
        "error",
        "ts",
        *(expr for name in _MEASUREMENT_COLUMNS for expr in (f"{name} IS NULL", name)),
    ]
    agg_exprs = min_by_exprs(order_exprs, "error", "ts", *_MEASUREMENT_COLUMNS)
    # Group by timestamp first so that the sort behind this aggregation gets nearly sorted input.
    return aggregate(
        points,
        ["receiver_ts", *track_keys],
        *agg_exprs,
        "sum(receptions) AS receptions",
    )


def slice_tracks(
    points: DataFrame, track_keys: Sequence[str] = ("src_call",)
) -> SlicedRows:
    return with_overlap(points, track_keys, "receiver_ts", SLICE_OVERLAP)


def detect_speed_events(
    tracks: SlicedRows, track_keys: Sequence[str] = ("src_call",)
) -> DataFrame:
    """Detect take-off and landing events in sliced tracks.

    Each reception counts as a separate point, so a beacon received by multiple stations appears
    multiple times among the neighbouring points. Only the longest connected sequence is evaluated.
    """
    sliced_df, window = tracks
    point_struct = "struct(receiver_ts, speed, lon, lat, receptions)"
    takeoff_condition = f"before.speed < {TAKEOFF_KNOTS}D AND speed > {TAKEOFF_KNOTS}D"
    landing_condition = f"before.speed > {LANDING_KNOTS}D AND speed < {LANDING_KNOTS}D"
    crossings = sliced_df.selectExpr(
        "*",
        f"lag({point_struct}, 2) OVER {window} AS two_beacons_before",
        f"lag({point_struct}) OVER {window} AS before",
        f"{point_struct} AS here",
        f"lead({point_struct}) OVER {window} AS beacon_after",
        f"lead({point_struct}, 2) OVER {window} AS two_beacons_after",
    ).filter(f"own AND ({takeoff_condition} OR {landing_condition})")

    candidates = crossings.selectExpr(
        "*",
        evaluate_once(
            is_landing=f"speed < {LANDING_KNOTS}D",
            two_before="IF(before.receptions > 1, before, two_beacons_before)",
            after="IF(receptions > 1, here, beacon_after)",
            two_after="""CASE WHEN receptions > 2 THEN here
                              WHEN receptions + beacon_after.receptions > 2 THEN beacon_after
                              ELSE two_beacons_after END""",
        ),
    )
    # Each additional supporting point adds two to the event code, up to the first disconnected point.
    neighbour_checks = [
        ("two_before", "before", False),
        ("after", "here", True),
        ("two_after", "after", True),
    ]
    when_clauses = [f"WHEN ({_are_connected('before', 'here')}) IS NOT TRUE THEN NULL"]
    for i, (point, adjacent_point, is_after_crossing) in enumerate(neighbour_checks):
        when_clauses.append(
            f"WHEN ({_are_connected(point, adjacent_point)}) IS NOT TRUE THEN {2 * i}"
        )
        when_clauses.append(
            f"WHEN ({_speed_confirms_event(point, is_after_crossing)}) IS NOT TRUE THEN NULL"
        )
    event_expr = evaluate_once(
        event=f"smallint(CASE {' '.join(when_clauses)} ELSE 6 END + int(is_landing))"
    )
    return candidates.selectExpr(
        *track_keys, "receiver_ts", *_REPORTED_COLUMNS, event_expr
    ).filter("event IS NOT NULL")


def _are_connected(a: str, b: str) -> str:
    within_max_gap = f"abs({elapsed_micros(f'{a}.receiver_ts', f'{b}.receiver_ts')}) < {to_micros(MAX_GAP)}"
    return f"{within_max_gap} AND {sphere_distance(Point.of(a), Point.of(b))} < {MAX_STEP_M}"


def _speed_confirms_event(point: str, is_after_crossing: bool) -> str:
    """Build a SQL predicate that checks whether a point's speed is on the expected side of the event's threshold."""
    landing_op, takeoff_op = ("<", ">") if is_after_crossing else (">", "<")
    return f"IF(is_landing, {point}.speed {landing_op} {LANDING_KNOTS}D, {point}.speed {takeoff_op} {TAKEOFF_KNOTS}D)"


def detect(positions: DataFrame) -> DataFrame:
    """Detect take-offs and landings. Tracks are ordered by beacon timestamp to handle late-arriving data."""
    return detect_speed_events(slice_tracks(track_points(positions)))


def detect_as_scheduled(positions: DataFrame) -> DataFrame:
    """Compute the combined result of all scheduled detection runs in a single job.

    Each event keeps the values from the first run that detected it and the highest code across all runs.
    """
    offset = RUN_MINUTES[0] * MINUTE
    interval_start = shift_timestamp(
        bucket(shift_timestamp("ts", -offset), FIVE_MINUTES), offset
    )
    run_times = ", ".join(
        shift_timestamp(interval_start, step * FIVE_MINUTES)
        for step in range(RUN_LOOKBACK // FIVE_MINUTES + 1)
    )
    positions_by_run = positions.selectExpr(
        "*", f"explode(array({run_times})) AS run"
    ).filter(f"run >= ts AND pmod({epoch_minutes('run')}, 60) IN {tuple(RUN_MINUTES)}")
    track_keys = ("run", "src_call")
    return aggregate(
        detect_speed_events(
            slice_tracks(track_points(positions_by_run, track_keys), track_keys),
            track_keys,
        ),
        ["src_call", "receiver_ts"],
        *(f"min_by({column}, run) AS {column}" for column in _REPORTED_COLUMNS),
        "max(event) AS event",
    )


def at_airports(events: DataFrame, airports: DataFrame) -> DataFrame:
    """Match events to their nearest airport, dropping those outside its radius or altitude range.

    There is no fallback to the next-nearest airport.
    """
    airport_lookup = airports.select(
        "line_no", "name", "iso2", "tzid", "lon", "lat", "altitude"
    )
    altitude_m = feet_to_metres("altitude")
    return (
        nearest_within(
            events,
            airport_lookup,
            plane_distance_bound(DEFAULT_POINT, AIRPORT_RADIUS_M),
            "airport",
        )
        .filter(
            f"{altitude_m} BETWEEN airport.altitude - {BELOW_AIRPORT_M} AND airport.altitude + {ABOVE_AIRPORT_M}"
            f" AND {sphere_distance(DEFAULT_POINT, Point.of('airport'))} < {AIRPORT_RADIUS_M}"
        )
        .selectExpr(
            "src_call",
            "receiver_ts",
            "course",
            "event",
            *(
                f"airport.{field} AS airport_{field}"
                for field in ("line_no", "name", "iso2", "tzid")
            ),
        )
    )
