"""Ground station analytics: latest state, location, equipment and health checks."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from beaconry.analytics import changes
from beaconry.analytics.airports import with_nearest_airport
from beaconry.analytics.position_rollups import SETUP_TAGS
from beaconry.analytics.takeoffs import AIRPORT_RADIUS_M
from beaconry.functions.geo import compass_point
from beaconry.functions.labels import flag, classify_by_thresholds
from beaconry.functions.time import DAY, HOUR, WEEK, bucket, timestamp_literal
from beaconry.operators.containment import with_containing_area
from beaconry.operators.relational import aggregate

# Lookback period for health checks.
HEALTH_PERIOD = WEEK

EQUIPMENT_COLUMNS = ("antenna", "rf_filter", "amplifier", "dongle")

_ACTIVITY_AGGS = {"ts_first": "min", "ts_last": "max", "messages": "sum"}
# Maps each source of station activity to the columns taken from its latest message.
_COLUMNS_BY_SOURCE = {
    "sender": (),
    "position": ("lon", "lat", "altitude"),
    "status": ("version", "platform"),
}


def latest(
    daily_sightings: DataFrame, daily_positions: DataFrame, daily_statuses: DataFrame
) -> DataFrame:
    """Return per-source activity, latest location and software for every station in the three daily rollups."""
    return from_summaries(summaries(daily_sightings, daily_positions, daily_statuses))


def summaries(
    daily_sightings: DataFrame,
    daily_positions: DataFrame,
    daily_statuses: DataFrame,
    width: timedelta | None = None,
) -> DataFrame:
    """Compute per-station partial aggregates for :func:`latest`, optionally in time buckets of size ``width``.

    Latest values are stored with their timestamps so that summaries can be merged.
    """
    join_keys = ["src_call", "ts"] if width else ["src_call"]

    def aggregate_activity(
        daily_rollup: DataFrame, station_column: str, source: str
    ) -> DataFrame:
        latest_fields = ", ".join(_COLUMNS_BY_SOURCE[source])
        return aggregate(
            daily_rollup,
            [
                f"{station_column} AS src_call",
                *([f"{bucket('ts', width)} AS ts"] if width else []),
            ],
            *(
                f"{function}({name}) AS {name}_{source}"
                for name, function in _ACTIVITY_AGGS.items()
            ),
            *(
                [f"max(struct(ts_last, receiver, {latest_fields})) AS last_{source}"]
                if latest_fields
                else []
            ),
        )

    return (
        aggregate_activity(daily_sightings, "receiver", "sender")
        .join(
            aggregate_activity(daily_positions, "src_call", "position"),
            join_keys,
            "full",
        )
        .join(
            aggregate_activity(daily_statuses, "src_call", "status"), join_keys, "full"
        )
    )


def merge_summaries(parts: DataFrame) -> DataFrame:
    """Merge summaries from different days into one row per station."""
    agg_functions = {
        f"{name}_{source}": function
        for source in _COLUMNS_BY_SOURCE
        for name, function in _ACTIVITY_AGGS.items()
    }
    agg_functions |= {
        f"last_{source}": "max"
        for source, latest_fields in _COLUMNS_BY_SOURCE.items()
        if latest_fields
    }
    return aggregate(
        parts,
        ["src_call"],
        *(f"{function}({name}) AS {name}" for name, function in agg_functions.items()),
    )


def from_summaries(whole: DataFrame) -> DataFrame:
    columns = ["src_call"]
    for source, latest_fields in _COLUMNS_BY_SOURCE.items():
        columns += [f"{name}_{source}" for name in _ACTIVITY_AGGS] + [
            f"last_{source}.{name}" for name in latest_fields
        ]
    return whole.select(columns)


def reporting(receivers: DataFrame) -> DataFrame:
    """Filter to stations that have reported a version and platform. Only these appear in overviews and rankings."""
    return receivers.filter("version IS NOT NULL AND platform IS NOT NULL")


def nationalities(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Look up the country of each station. Stations exactly on a border match no country."""
    station_countries = with_containing_area(
        stations.select("src_call", "lon", "lat"),
        countries,
        "iso2",
        include_border=False,
    )
    return station_countries.selectExpr("*", f"{flag('iso2')} AS flag")


def sites(
    stations: DataFrame, station_countries: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return each station's country and nearest airport. The distance is null outside the airport radius."""
    nearest_airports = with_nearest_airport(
        stations.select("src_call", "lon", "lat"), airports
    ).selectExpr(
        "src_call",
        "airport_name",
        "airport_code",
        "airport_iso2",
        f"IF(airport_distance < {AIRPORT_RADIUS_M}, airport_distance, NULL) AS airport_distance",
        "airport_radial",
        f"{compass_point('airport_radial')} AS compass",
    )
    return station_countries.join(nearest_airports, "src_call", "left")


def equipment(
    stations: DataFrame, setup_reports: DataFrame, curated: DataFrame
) -> DataFrame:
    """Return each station's latest self-reported equipment, falling back to the curated list.

    The fallback applies to the whole record, not to individual fields.
    """
    reported_equipment = aggregate(
        setup_reports,
        ["src_call"],
        f"max_by(struct({', '.join(SETUP_TAGS.values())}), ts) AS announced",
    )
    curated_equipment = curated.selectExpr(
        "receiver AS src_call", f"struct({', '.join(EQUIPMENT_COLUMNS)}) AS listed"
    )
    equipment_exprs = [
        f"IF(announced IS NULL, {f'listed.{name}' if name in EQUIPMENT_COLUMNS else 'NULL'}, announced.{name}) AS {name}"
        for name in SETUP_TAGS.values()
    ]
    return (
        stations.join(reported_equipment, "src_call", "left")
        .join(curated_equipment, "src_call", "left")
        .selectExpr(
            "src_call", "announced IS NOT NULL AS self_reported", *equipment_exprs
        )
    )


def health(
    stations: DataFrame,
    recent_statistics: DataFrame,
    recent_statuses: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Check each station's online status, aircraft reception, range, CPU temperature and frequency error."""
    ranges = aggregate(
        recent_statistics,
        ["receiver AS src_call"],
        "max(distance_confirmed) AS range_m",
    )
    status_metrics = aggregate(
        recent_statuses,
        ["src_call"],
        "max(cpu_temperature) AS cpu_temp",
        "avg(rf_correction_automatic) AS rf_corr",
    )
    sighting_thresholds = {
        "GOOD": f"> {timestamp_literal(as_of - 3 * DAY)}",
        "WARNING": f"> {timestamp_literal(as_of - WEEK)}",
    }
    return (
        stations.join(ranges, "src_call", "left")
        .join(status_metrics, "src_call", "left")
        .selectExpr(
            "src_call",
            f"IF(ts_last_position > {timestamp_literal(as_of - HOUR)}, 'ONLINE', 'OFFLINE') AS online",
            f"{classify_by_thresholds('ts_last_sender', sighting_thresholds, 'BLIND', unknown='BLIND')} AS sighted",
            "range_m",
            f"{classify_by_thresholds('range_m', {'BLIND': '< 10000', 'WARNING': '< 25000'}, 'GOOD')} AS range_check",
            "cpu_temp",
            f"{_health_status_expr('cpu_temp', 70, 80)} AS cpu_temp_check",
            "rf_corr",
            f"{_health_status_expr('round(abs(rf_corr), 6)', 10, 20)} AS rf_corr_check",
        )
    )


def _health_status_expr(
    value: str, warning_threshold: int, error_threshold: int
) -> str:
    return classify_by_thresholds(
        value,
        {"OK": f"< {warning_threshold}", "WARNING": f"< {error_threshold}"},
        "ERROR",
    )


def _count_events(events: DataFrame, flags: Mapping[str, int]) -> DataFrame:
    return aggregate(
        events,
        ["src_call"],
        *(f"count_if((event & {bit}) > 0) AS {name}" for name, bit in flags.items()),
    )


def overview(
    stations: DataFrame,
    sites: DataFrame,
    equipment: DataFrame,
    health: DataFrame,
    recent_status_changes: DataFrame,
    recent_position_changes: DataFrame,
) -> DataFrame:
    """Return one row per station with its site, software, equipment, health, and recent reboot and change counts."""
    status_flags = {
        "reboots": changes.REBOOTED,
        "server_changes": changes.SERVER_CHANGED,
        "version_changes": changes.VERSION_CHANGED,
        "platform_changes": changes.PLATFORM_CHANGED,
    }
    position_flags = {
        "altitude_changes": changes.ALTITUDE_CHANGED,
        "location_changes": changes.LOCATION_CHANGED,
    }
    joined_df = sites.selectExpr(
        "src_call", "lon", "lat", "iso2", "airport_name", "airport_distance"
    )
    for details_df in (
        stations.selectExpr("src_call", "version", "platform"),
        equipment.selectExpr("src_call", *EQUIPMENT_COLUMNS),
        health.drop("cpu_temp", "rf_corr"),
        _count_events(recent_status_changes, status_flags),
        _count_events(recent_position_changes, position_flags),
    ):
        joined_df = joined_df.join(details_df, "src_call", "left")
    return joined_df.selectExpr(
        "*",
        f"{_health_status_expr('reboots', 14, 28)} AS reboots_check",
        f"{_health_status_expr('server_changes', 28, 56)} AS server_changes_check",
        f"{classify_by_thresholds('altitude_changes', {'OK': '= 0'}, 'WARNING')} AS altitude_changes_check",
        f"{classify_by_thresholds('location_changes', {'OK': '= 0'}, 'ERROR')} AS location_changes_check",
    )
