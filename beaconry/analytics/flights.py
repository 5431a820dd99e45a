"""Derive flights, airport traffic and unlisted airfields from take-offs and landings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beaconry.analytics.takeoffs import IS_TAKEOFF
from beaconry.analytics.terrain import with_elevation
from beaconry.functions.beacons import FROM_AIRCRAFT
from beaconry.functions.geo import feet_to_metres
from beaconry.functions.time import (
    DAY,
    bucket,
    format_hh_mm,
    elapsed_micros,
    epoch_minutes,
    utc_date,
)
from beaconry.operators.clustering import cluster_places
from beaconry.operators.raster import Raster
from beaconry.operators.relational import aggregate, skew_join
from beaconry.operators.sequences import asof_join, with_context
from beaconry.storage.scratch import materialize

AIRFIELD_STEP_M = 500
AIRFIELD_MIN_EVENTS = 3

_MOVEMENT_AGGS = (
    f"count_if({IS_TAKEOFF}) AS takeoffs",
    f"count_if(NOT {IS_TAKEOFF}) AS landings",
    "count(DISTINCT src_call) AS aircraft",
)


def logbook(movements: DataFrame) -> DataFrame:
    """Pair each take-off with the landing that follows it, and flag unmatched take-offs and landings."""
    events = movements.selectExpr(
        "src_call",
        "receiver_ts AS ts",
        f"{IS_TAKEOFF} AS is_takeoff",
        "airport_name AS airport",
        "airport_iso2 AS iso2",
        f"{bucket('receiver_ts', DAY)} AS slice",
    )
    df, window = with_context(events, ["src_call"], ["ts"], after=1)
    columns = ("ts", "airport", "iso2")
    entries = (
        df.selectExpr(
            "*",
            f"lead(struct(is_takeoff, {', '.join(columns)})) OVER {window} AS following",
        )
        .filter("own AND (is_takeoff OR NOT following.is_takeoff)")
        .selectExpr(
            "src_call",
            "ts AS event_ts",
            *(
                f"IF(is_takeoff, {column}, NULL) AS takeoff_{column}"
                for column in columns
            ),
            *(
                f"IF(following.is_takeoff, NULL, following.{column}) AS landing_{column}"
                for column in columns
            ),
            """CASE WHEN NOT is_takeoff THEN 'ERROR: NO TAKEOFF FOUND'
                    WHEN following IS NULL THEN 'WARNING: NOT LANDED YET'
                    WHEN following.is_takeoff THEN 'ERROR: NO LANDING FOUND'
                    ELSE 'OK' END AS check_state""",
        )
    )
    departure = epoch_minutes("takeoff_ts")
    arrival = epoch_minutes("landing_ts")
    return entries.selectExpr(
        "*",
        f"string({utc_date('coalesce(takeoff_ts, landing_ts)')}) AS str_date",
        f"{format_hh_mm(departure)} AS str_takeoff",
        f"{format_hh_mm(arrival)} AS str_landing",
        f"{format_hh_mm(f'{arrival} - {departure}')} AS str_duration",
    )


def compute_flight_statistics(
    logbook: DataFrame, positions: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Compute duration, radio coverage and maximum speed, altitude and height above ground per completed flight."""
    flights = logbook.filter("check_state = 'OK'").selectExpr(
        "src_call", "takeoff_ts AS receiver_ts", "landing_ts"
    )
    plausible_metrics = [
        f"IF(plausibility = 0, {name}, NULL) AS {name}"
        for name in ("speed", "altitude", "location", "elevation")
    ]
    receptions = positions.filter(FROM_AIRCRAFT).selectExpr(
        "src_call", "receiver_ts", "receiver", *plausible_metrics
    )
    # A sender's flights do not overlap, so a reception can only belong to the most recently started one.
    in_flight = (
        asof_join(receptions, flights, "src_call", "receiver_ts", "flight")
        .selectExpr(
            "* EXCEPT (flight)", "flight.receiver_ts AS takeoff_ts", "flight.landing_ts"
        )
        .filter("receiver_ts <= landing_ts")
    )
    return aggregate(
        with_elevation(in_flight, Raster(tiles)),
        ["src_call", "takeoff_ts", "landing_ts"],
        f"{elapsed_micros('takeoff_ts', 'landing_ts')} / 1000000 AS duration_s",
        "count(*) AS messages",
        "count(DISTINCT receiver_ts) AS beacons",
        "count(DISTINCT receiver) AS receivers",
        "max(speed) AS speed_max",
        "max(altitude) AS altitude_max",
        f"max({feet_to_metres('altitude')} - elevation) AS height_max_m",
    )


def compute_airport_traffic(movements: DataFrame) -> DataFrame:
    """Compute take-offs, landings, distinct aircraft and operating hours per airport and day."""
    return aggregate(
        movements,
        [
            f"{utc_date('receiver_ts')} AS day",
            "airport_line_no",
            "airport_name",
            "airport_iso2",
        ],
        *_MOVEMENT_AGGS,
        "min(receiver_ts) AS first_ts",
        "max(receiver_ts) AS last_ts",
    )


def find_unlisted_airfields(events: DataFrame, movements: DataFrame) -> DataFrame:
    """Find spatial clusters of take-offs and landings that match no known airport."""
    unmatched = materialize(events.join(movements, ["src_call", "receiver_ts"], "anti"))
    clusters = aggregate(
        skew_join(
            unmatched,
            cluster_places(unmatched, AIRFIELD_STEP_M),
            ["lon", "lat"],
            "inner",
        ),
        ["cluster"],
        "min(receiver_ts) AS first_ts",
        "min(struct(receiver_ts, src_call)).src_call AS first_src_call",
        *_MOVEMENT_AGGS,
        "avg(lon) AS lon",
        "avg(lat) AS lat",
    )
    return clusters.filter(f"takeoffs + landings >= {AIRFIELD_MIN_EVENTS}").drop(
        "cluster"
    )
