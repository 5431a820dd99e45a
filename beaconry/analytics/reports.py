"""Report tables and time series for the dashboards."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from beaconry.analytics.airports import with_nearest_airport
from beaconry.analytics.senders import days_to_expiry
from beaconry.functions.beacons import FROM_STATION, HAS_LOCATION
from beaconry.functions.labels import (
    address_type_name,
    aircraft_type_name,
    flag,
    classify_by_thresholds,
    model_category_name,
)
from beaconry.functions.text import hex_address
from beaconry.functions.time import DAY, MINUTE, bucket, timestamp_literal
from beaconry.operators.ordering import with_row_number
from beaconry.operators.relational import (
    aggregate,
    collapse_duplicates,
    expand_duplicates,
    skew_join,
    max_by_exprs,
    union_all,
)
from beaconry.operators.sequences import assign_slices, running_total, with_context
from beaconry.sources.lookups import AIRCRAFT_TYPE_COUNT

OVERVIEW_PERIOD = 3 * DAY

# The owner is in the device database and has consented to tracking and identification.
_HAS_CONSENT = "NOT ddb_is_notrack AND NOT ddb_is_noident"
_SIGNAL_METRICS = ("noise", "senders_signal_quality", "good_senders_signal_quality")

Selection = str | Collection[str] | None


def only(df: DataFrame, **filters: Selection) -> DataFrame:
    """Filter rows by the given value or values for each column. Filters set to ``None`` are ignored."""
    for column, values in filters.items():
        if values is not None:
            df = df.filter(
                col(column).isin([values] if isinstance(values, str) else list(values))
            )
    return df


def build_airport_fleet_report(
    senders: DataFrame, sender_airports: DataFrame
) -> DataFrame:
    """List aircraft with the airport nearest to their last position and their configuration checks."""
    return senders.join(sender_airports, "src_call").selectExpr(
        "src_call",
        "airport_iso2",
        "airport_name",
        f"{aircraft_type_name('aircraft_type')} AS aircraft",
        "ddb_registration AS registration",
        "ddb_model AS model",
        "software_version",
        "expiry_date",
        "check_registration_type",
        "check_registration_unique",
        "check_ddb_type",
        "check_expiry",
    )


def check_ddb_consistency(senders: DataFrame) -> DataFrame:
    """Report whether each device's settings match its device database entry."""
    # Only these callsign prefixes imply an address from a national allocation block.
    has_national_address = "left(src_call, 3) IN ('ICA', 'PAW')"
    return senders.filter(_HAS_CONSENT).selectExpr(
        "src_call",
        "aircraft_type",
        "address_type",
        "ddb_address_type",
        "ddb_registration AS registration",
        "ddb_model AS model",
        f"{model_category_name('ddb_model_type')} AS category",
        f"{flag('registration_iso2')} AS registration_flag",
        f"IF({has_national_address}, {flag('block_iso2')}, '') AS block_flag",
        "check_country",
        "check_registration_type",
        "check_registration_unique",
        "check_address_type",
        "check_ddb_type",
    )


def build_registration_matrix(senders: DataFrame) -> DataFrame:
    """List the aircraft types allowed for each registration and check the device's type against them."""
    return senders.filter(_HAS_CONSENT).selectExpr(
        "src_call",
        "ddb_registration AS registration",
        "regex",
        "description",
        *(
            f"IF(array_contains(registration_types, {n}S), 'X', '') AS type_{n}"
            for n in range(AIRCRAFT_TYPE_COUNT)
        ),
        """CASE array_contains(registration_types, aircraft_type)
               WHEN true THEN 'YES'
               WHEN false THEN IF(size(array_remove(registration_types, 0S)) = 0, 'JOKER', 'NO')
               ELSE 'UNKNOWN' END AS verdict""",
    )


def build_visibility_report(senders: DataFrame, as_of: datetime) -> DataFrame:
    """List trackable aircraft with their stealth setting and firmware expiry status."""
    expiry_thresholds = {
        "GOOD": ">= 360",
        "MINOR": "> 180",
        "MAJOR": "> 30",
        "CRITICAL": "> 1",
    }
    return senders.filter(f"NOT is_notrack AND {_HAS_CONSENT}").selectExpr(
        "src_call",
        "address",
        "CASE is_stealth WHEN true THEN 'NO' WHEN false THEN 'YES' ELSE 'UNKNOWN' END AS visible",
        "software_version",
        "expiry_date",
        f"{classify_by_thresholds(days_to_expiry(as_of), expiry_thresholds, 'EXPIRED')} AS software_state",
        "concat('0x', hardware_version) AS hardware",
    )


def compare_registry_entries(senders: DataFrame) -> DataFrame:
    """Return each sender's privacy class alongside its entries in all four registries."""
    return senders.selectExpr(
        "src_call",
        f"{hex_address('address')} AS hex_address",
        f"{address_type_name('address_type')} AS address_issuer",
        "privacy",
        *(f"ddb_{field}" for field in ("registration", "cn", "model")),
        *(f"opensky_{field}" for field in ("registration", "manufacturer", "model")),
        *(
            f"weglide_{field}"
            for field in ("registration", "cn", "model", "valid_until", "pilot")
        ),
        *(f"flarmnet_{field}" for field in ("registration", "cn", "model", "radio")),
        *(f"hardware_{field}" for field in ("devtype", "manufacturer", "model")),
    )


def build_filter_options(
    senders: DataFrame,
    sender_airports: DataFrame,
    station_countries: DataFrame,
    ddb: DataFrame,
) -> DataFrame:
    """Return the distinct dashboard filter values for airports, stations, senders and public registrations."""
    public_devices = ddb.filter("NOT is_notrack AND NOT is_noident").join(
        senders.select("address").distinct(), "address"
    )
    options = union_all(
        [
            sender_airports.selectExpr(
                "'airport' AS selector", "airport_iso2 AS iso2", "airport_name AS value"
            ),
            station_countries.selectExpr(
                "'receiver' AS selector", "iso2", "src_call AS value"
            ),
            senders.selectExpr("'sender' AS selector", "src_call AS value"),
            public_devices.selectExpr(
                "'registration' AS selector", "registration AS value"
            ),
        ]
    )
    return options.filter("value IS NOT NULL").distinct()


def build_receiver_overview(
    receivers: DataFrame, recent_statistics: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute short-term health indicators for all stations."""
    activity = aggregate(
        recent_statistics.filter("distance IS NOT NULL"),
        ["receiver AS src_call"],
        "max(ts) AS last_sighting",
        "max(distance) AS distance",
        "max(normalized_quality) AS quality",
    )
    checks = {
        "sighted": ("last_sighting", f"> {timestamp_literal(as_of - DAY)}"),
        "range_check": ("distance", ">= 10000"),
        "quality_check": ("quality", ">= 10"),
    }
    return receivers.join(activity, "src_call", "left").selectExpr(
        "src_call",
        f"IF(ts_last_position > {timestamp_literal(as_of - 10 * MINUTE)}, 'ONLINE', 'OFFLINE') AS online",
        *(
            f"{classify_by_thresholds(column, {'GOOD': condition}, 'WARNING', 'BLIND')} AS {name}"
            for name, (column, condition) in checks.items()
        ),
    )


def list_stations_by_country(
    overview: DataFrame, station_countries: DataFrame
) -> DataFrame:
    """List station health indicators with the country flag, numbered in callsign order within each country.

    Stations without a country are excluded.
    """
    stations = (
        station_countries.filter("iso2 IS NOT NULL")
        .select("src_call", "iso2", "flag")
        .join(overview, "src_call")
    )
    numbered_df = with_row_number(stations, ["iso2", "src_call"])
    country_offsets = aggregate(numbered_df, ["iso2"], "min(seq) AS first_seq")
    return skew_join(numbered_df, country_offsets, ["iso2"], "inner").selectExpr(
        "src_call",
        "iso2",
        "flag",
        "seq - first_seq + 1 AS seq",
        *overview.drop("src_call").columns,
    )


def find_nearest_airports(
    senders: DataFrame, stations: DataFrame, airports: DataFrame
) -> DataFrame:
    """Look up the nearest airport for each sender and station. Those without a location get no airport details."""
    dfs_by_side = {"sender": senders, "receiver": stations}
    locations = union_all(
        df.selectExpr(f"'{side}' AS side", "src_call", "lon", "lat")
        for side, df in dfs_by_side.items()
    )
    return with_nearest_airport(locations, airports).selectExpr(
        "side",
        "src_call",
        *(f"airport_{field}" for field in ("line_no", "name", "code", "iso2")),
        f"{flag('airport_iso2')} AS airport_flag",
        *(f"airport_{field}" for field in ("lon", "lat", "altitude", "style")),
    )


def build_receiver_annotations(statuses: DataFrame) -> DataFrame:
    """Build server change and reboot annotations for station charts. A null counter does not count as a reboot here."""
    order_columns = ["ts", "receiver", "senders_messages"]
    heartbeats = assign_slices(
        statuses.select("src_call", *order_columns).distinct(),
        ["src_call"],
        "ts",
        raw=statuses,
    )
    sliced_df, window = with_context(heartbeats, ["src_call"], order_columns, before=1)
    annotations_expr = """stack(2,
        receiver <> previous.receiver, 'server changed', concat(previous.receiver, ' to ', receiver),
        senders_messages < previous.senders_messages, 'reboot', NULL) AS (applies, event, detail)"""
    return (
        sliced_df.selectExpr(
            "*", f"lag(struct(receiver, senders_messages)) OVER {window} AS previous"
        )
        .filter("own")
        .selectExpr("src_call", "ts", annotations_expr)
        .filter("applies")
        .drop("applies")
    )


def get_latest_readings(statuses: DataFrame) -> DataFrame:
    """Return the temperature and signal readings from each station's latest heartbeat."""
    return aggregate(
        statuses.filter(FROM_STATION),
        ["src_call"],
        *max_by_exprs(["ts", "cpu_temperature", *_SIGNAL_METRICS]),
    )


def get_signal_readings(statuses: DataFrame) -> DataFrame:
    """Return the noise and signal metrics from every station heartbeat, for full-resolution charts."""
    return statuses.filter(FROM_STATION).selectExpr("src_call", "ts", *_SIGNAL_METRICS)


def build_quality_series(sightings: DataFrame, statuses: DataFrame) -> DataFrame:
    """Compute daily maximums of each station's measured signal quality and self-reported signal metrics."""
    day_bucket = f"{bucket('ts', DAY)} AS ts"
    measured_df = sightings.selectExpr(
        day_bucket, "receiver", "normalized_quality_max AS normalized_quality"
    )
    reported_df = get_signal_readings(statuses).selectExpr(
        day_bucket, "src_call AS receiver", *_SIGNAL_METRICS
    )
    max_exprs = [
        f"max({metric}) AS {metric}"
        for metric in ("normalized_quality", *_SIGNAL_METRICS)
    ]
    return aggregate(
        union_all([measured_df, reported_df]), ["ts", "receiver"], *max_exprs
    )


def build_track_report(positions: DataFrame) -> DataFrame:
    """Number the receptions that have a location chronologically per sender. Null beacon timestamps sort last."""
    point_columns = ("receiver_ts", "ts", "lon", "lat")
    receptions = positions.filter(HAS_LOCATION).selectExpr(
        "src_call", "receiver_ts", "ts", "location.*"
    )
    points = assign_slices(
        collapse_duplicates(receptions),
        ["src_call"],
        "coalesce(receiver_ts, ts)",
        raw=receptions,
    )
    numbered_df = running_total(
        points,
        ["src_call"],
        "struct(receiver_ts IS NULL, slice)",
        point_columns,
        "copies",
    )
    return expand_duplicates(numbered_df).selectExpr(
        "src_call", "running - copies + copy AS seq", *point_columns
    )
