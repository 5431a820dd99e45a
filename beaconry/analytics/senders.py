"""Sender analytics: latest state, enriched in stages with registry data and validation checks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from beaconry.analytics.airports import with_nearest_airport
from beaconry.analytics.devices import check_aircraft_types
from beaconry.analytics.position_rollups import (
    LOCATION_COLUMNS,
    SETTING_COLUMNS,
    VERSION_COLUMNS,
)
from beaconry.analytics.takeoffs import IS_TAKEOFF
from beaconry.functions.labels import flag, classify_by_thresholds
from beaconry.functions.text import first_non_empty, matches
from beaconry.functions.time import DAY, EPOCH, bucket, utc
from beaconry.operators.relational import aggregate, skew_join

# Minimum messages and active days needed to distinguish a real device from a reception error.
DEVICE_MIN_MESSAGES = 3
DEVICE_MIN_DAYS = 3
# Range is reported over this lookback period, for senders with these callsign prefixes.
RANGE_PERIOD = 30 * DAY
RANGE_PREFIXES = ("ICA", "FLR")
# Placeholder registrations that owners enter to stay anonymous.
PLACEHOLDER_REGISTRATION = "(?s)[DF]-[Xx].{3}|X-.*"

_CONFIG_COLUMNS = (*SETTING_COLUMNS, *VERSION_COLUMNS)
_TOTAL_COLUMNS = ("messages", "buckets_15m", "buckets_1d")
_OTHER_REGISTRIES = ("opensky", "weglide", "flarmnet")
_DDB_FIELDS = (
    "address_type",
    "model",
    "model_type",
    "registration",
    "cn",
    "is_notrack",
    "is_noident",
)
_NEAREST_AIRPORT_COLUMNS = (
    "airport_name",
    "airport_iso2",
    "airport_distance",
    "airport_radial",
)

CHECK_COLUMNS = (
    "check_ddb_type",
    "check_registration_type",
    "check_address_type",
    "check_duplicate",
    "check_software",
    "check_expiry",
    "check_registration_unique",
    *(f"check_{registry}" for registry in _OTHER_REGISTRIES),
)


def latest(daily_device_stats: DataFrame) -> DataFrame:
    """Return each sender's latest location, latest non-null settings and versions, and totals."""
    return from_summaries(summaries(daily_device_stats))


def summaries(
    daily_device_stats: DataFrame, width: timedelta | None = None
) -> DataFrame:
    """Compute per-sender partial aggregates for :func:`latest`, optionally in time buckets of size ``width``.

    Latest values are stored with their timestamps so that summaries can be merged.
    """
    order_fields = "ts_last, original_address"
    return aggregate(
        daily_device_stats,
        ["src_call", *([f"{bucket('ts', width)} AS ts"] if width else [])],
        "collect_set(original_address) AS original_addresses",
        f"max(struct({order_fields}, {', '.join(LOCATION_COLUMNS)})) AS place",
        *(
            f"max(struct({order_fields}, {name} AS value)) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            for name in _CONFIG_COLUMNS
        ),
        "sum(messages) AS messages",
        "sum(buckets_15m) AS buckets_15m",
        "count(*) AS buckets_1d",
    )


def merge_summaries(parts: DataFrame) -> DataFrame:
    """Merge summaries from different days into one row per sender."""
    return aggregate(
        parts,
        ["src_call"],
        "array_distinct(flatten(collect_set(original_addresses))) AS original_addresses",
        *(f"max({name}) AS {name}" for name in ("place", *_CONFIG_COLUMNS)),
        *(f"sum({name}) AS {name}" for name in _TOTAL_COLUMNS),
    )


def from_summaries(whole: DataFrame) -> DataFrame:
    return whole.selectExpr(
        "src_call",
        "IF(size(original_addresses) > 0, sort_array(original_addresses), NULL) AS original_addresses",
        *(f"place.{name}" for name in ("ts_last", *LOCATION_COLUMNS)),
        *(f"{name}.value AS {name}" for name in _CONFIG_COLUMNS),
        *_TOTAL_COLUMNS,
    )


def rival_devices(daily_device_stats: DataFrame, firmware: DataFrame) -> DataFrame:
    """Find physical devices that share a callsign, counting only days with valid firmware."""
    valid_firmware_df = _with_expiry(
        daily_device_stats.filter("original_address IS NOT NULL"), firmware
    ).filter("timestamp_seconds(unix_date(expiry_date) * 86400L) >= ts_last")
    devices = aggregate(
        valid_firmware_df,
        ["src_call", "original_address"],
        *(
            f"max_by({name}, ts) AS {name}"
            for name in (
                "ts_last",
                *LOCATION_COLUMNS,
                "address",
                "aircraft_type",
                *VERSION_COLUMNS,
            )
        ),
        "sum(messages) AS messages",
        "count(*) AS days",
    ).filter(f"messages >= {DEVICE_MIN_MESSAGES} AND days >= {DEVICE_MIN_DAYS}")
    duplicate_callsigns = aggregate(
        devices, ["src_call"], "count(*) AS duplicates"
    ).filter("duplicates > 1")
    return skew_join(devices, duplicate_callsigns, ["src_call"], "inner")


def duplicates(duplicate_devices: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the airport nearest to each duplicate device's last position, to help find its owner."""
    return with_nearest_airport(duplicate_devices, airports).selectExpr(
        *duplicate_devices.columns, *_NEAREST_AIRPORT_COLUMNS
    )


def days_to_expiry(as_of: datetime) -> str:
    return f"(unix_date(expiry_date) - {(utc(as_of) - EPOCH) / DAY}D)"


def _with_expiry(df: DataFrame, firmware: DataFrame) -> DataFrame:
    return skew_join(
        df,
        firmware.selectExpr("version AS software_version", "expiry_date"),
        ["software_version"],
    )


def with_device_entry(
    senders: DataFrame, audited_ddb: DataFrame, firmware: DataFrame, as_of: datetime
) -> DataFrame:
    """Join each sender's device database entry (``ddb_*``) and validate its settings and firmware."""
    ddb_entries = audited_ddb.withColumnsRenamed(
        {field: f"ddb_{field}" for field in _DDB_FIELDS}
    )
    configured_types = "IF(aircraft_type IS NULL, NULL, array(aircraft_type))"
    return _with_expiry(
        skew_join(senders, ddb_entries, ["address"]), firmware
    ).selectExpr(
        "*",
        f"{check_aircraft_types(configured_types, 'ddb_types')} AS check_ddb_type",
        f"{check_aircraft_types(configured_types, 'registration_types')} AS check_registration_type",
        """CASE WHEN address_type IS NULL THEN '' WHEN ddb_address_type IS NULL THEN 'UNKNOWN'
                WHEN address_type = ddb_address_type THEN 'OK' ELSE 'ERROR' END AS check_address_type""",
        """CASE WHEN software_version IS NULL THEN ''
                WHEN expiry_date IS NULL THEN 'ERROR' ELSE 'OK' END AS check_software""",
        f"{classify_by_thresholds(days_to_expiry(as_of), {'OK': '> 90', 'WARNING': '> 1'}, 'ERROR')} AS check_expiry",
        "IF(registration_holders = 1, 'OK', 'ERROR') AS check_registration_unique",
    )


def with_identity(
    senders: DataFrame,
    opensky: DataFrame,
    weglide: DataFrame,
    flarmnet: DataFrame,
    hardware: DataFrame,
) -> DataFrame:
    """Join the other registries and the hardware lookup, then resolve each sender's identity and privacy class.

    Expects the output of :func:`with_device_entry`. Device database values take precedence.
    """
    registry_entries = (
        _prefix_columns(opensky, "opensky", "address")
        .join(_prefix_columns(weglide, "weglide", "address"), "address", "full")
        .join(_prefix_columns(flarmnet, "flarmnet", "address"), "address", "full")
    )
    hardware_models = hardware.selectExpr(
        "smallint(hwver) AS hardware_version", "devtype", "manufacturer", "model"
    )
    enriched_df = skew_join(
        skew_join(senders, registry_entries, ["address"]),
        _prefix_columns(hardware_models, "hardware", "hardware_version"),
        ["hardware_version"],
    )

    def resolve_field(field: str) -> str:
        candidates = (f"{registry}_{field}" for registry in ("ddb", *_OTHER_REGISTRIES))
        return f"{first_non_empty(*(column for column in candidates if column in enriched_df.columns))} AS {field}"

    registration_checks = [
        f"""CASE WHEN coalesce({registry}_registration, '') = '' THEN '' WHEN ddb_registration IS NULL THEN 'WARNING'
                 WHEN ddb_registration = {registry}_registration THEN 'OK' ELSE 'ERROR' END AS check_{registry}"""
        for registry in _OTHER_REGISTRIES
    ]
    is_placeholder = matches("ddb_registration", PLACEHOLDER_REGISTRATION)
    # Reasons a sender must be hidden, highest priority first.
    privacy_rules = {
        "FLARM:STEALTH": "is_stealth",
        "FLARM:NOTRACK": "is_notrack",
        "DDB:UNKNOWN": "ddb_is_noident IS NULL",
        "DDB:NOIDENT": "ddb_is_noident",
        "DDB:NOTRACK": "ddb_is_notrack",
        "REG:NOIDENT": f"coalesce({is_placeholder}, ddb_model_type BETWEEN 1 AND 4)",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in privacy_rules.items()
    )
    return enriched_df.selectExpr(
        "*",
        *map(resolve_field, ("registration", "cn", "model")),
        "coalesce(registration_iso2, block_iso2, '') AS iso2",
        f"{flag('coalesce(registration_iso2, block_iso2)')} AS flag",
        f"CASE {when_clauses} ELSE 'OK' END AS privacy",
        *registration_checks,
    )


def _prefix_columns(df: DataFrame, prefix: str, join_key: str) -> DataFrame:
    return df.toDF(
        *(
            column if column == join_key else f"{prefix}_{column}"
            for column in df.columns
        )
    )


def with_duplicate_check(senders: DataFrame, duplicate_devices: DataFrame) -> DataFrame:
    """Add ``check_duplicate``, which flags senders whose address is used by multiple devices."""
    duplicate_addresses = aggregate(
        duplicate_devices, ["address"], "true AS is_contested"
    )
    return skew_join(senders, duplicate_addresses, ["address"]).selectExpr(
        "* EXCEPT (is_contested)", "IF(is_contested, 'ERROR', 'OK') AS check_duplicate"
    )


def whereabouts(senders: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the nearest airport for each sender with a known location."""
    locations = senders.filter("lon IS NOT NULL").select("src_call", "lon", "lat")
    return with_nearest_airport(locations, airports).drop("lon", "lat")


def overview(
    checked_senders: DataFrame,
    sender_airports: DataFrame,
    movements: DataFrame,
    recent_records: DataFrame,
) -> DataFrame:
    """Return one row per sender with its state, identity, checks, nearest airport, last take-off and recent range."""
    latest_takeoffs = aggregate(
        movements.filter(IS_TAKEOFF),
        ["src_call"],
        "max_by(airport_name, receiver_ts) AS takeoff_airport",
        "max_by(airport_iso2, receiver_ts) AS takeoff_iso2",
    )
    ranges = aggregate(
        recent_records.filter(
            " OR ".join(
                f"startswith(src_call, '{prefix}')" for prefix in RANGE_PREFIXES
            )
        ),
        ["src_call"],
        "min(distance_min) AS records_distance_min",
        "max(distance_max) AS records_distance_max",
        "min(normalized_quality_min) AS records_quality_min",
        "max(normalized_quality_max) AS records_quality_max",
    )
    state_columns = (
        "src_call",
        "ts_last",
        "lon",
        "lat",
        "address",
        "aircraft_type",
        "software_version",
    )
    joined_df = checked_senders.selectExpr(
        *state_columns, "registration", "cn", "model", "iso2", "privacy", *CHECK_COLUMNS
    )
    for details_df in (
        sender_airports.selectExpr("src_call", *_NEAREST_AIRPORT_COLUMNS),
        latest_takeoffs,
        ranges,
    ):
        joined_df = joined_df.join(details_df, "src_call", "left")
    return joined_df
