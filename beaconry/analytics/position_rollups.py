"""Time-bucketed rollups of position beacons. ``ts`` is the start of a row's bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beaconry.functions.beacons import (
    AIRCRAFT_PROTOCOLS,
    COORDINATES,
    DIRECTION_PROTOCOLS,
    FROM_AIRCRAFT,
    FROM_KNOWN_AIRCRAFT,
    FROM_STATION,
    NOT_ANONYMOUS,
    SETUP_PROTOCOLS,
    STATION_PROTOCOL,
)
from beaconry.functions.geo import sector
from beaconry.functions.text import is_in
from beaconry.functions.time import DAY, FIVE_MINUTES, HOUR, QUARTER_HOUR, bucket
from beaconry.operators.relational import aggregate, max_by_exprs

LOCATION_COLUMNS = ("lon", "lat", "altitude")
SETTING_COLUMNS = (
    "address_type",
    "aircraft_type",
    "is_stealth",
    "is_notrack",
    "address",
)
VERSION_COLUMNS = ("software_version", "hardware_version")
_METRIC_COLUMNS = ("distance", "altitude", "normalized_quality")
MIN_MAX_COLUMNS = tuple(
    f"{metric}_{agg}" for metric in _METRIC_COLUMNS for agg in ("min", "max")
)

# Maps the tags in station setup announcements to output columns.
SETUP_TAGS = {
    "antenna": "antenna",
    "filter": "rf_filter",
    "amplifier": "amplifier",
    "dongle": "dongle",
    "club": "club",
    "email": "email",
    "website": "website",
    "note": "note",
}

_LINK_KEYS = ("src_call", "dst_call", "receiver", "original_address", "plausibility")
# The feed columns that the five-minute rollup reads.
POSITIONS_5M_INPUT_COLUMNS = (
    "ts",
    *_LINK_KEYS,
    "address",
    "location",
    *_METRIC_COLUMNS,
)

_QUARTER_HOUR_BUCKET = f"{bucket('ts', QUARTER_HOUR)} AS ts"
_DAY_BUCKET = f"{bucket('ts', DAY)} AS ts"

_TIME_AND_LOCATION_AGGS = (
    "min(ts_first) AS ts_first",
    "max(ts_last) AS ts_last",
    *max_by_exprs(["ts_last", *LOCATION_COLUMNS], *LOCATION_COLUMNS),
)
_SUMMARY_AGGS = (
    *_TIME_AND_LOCATION_AGGS,
    *(
        f"{agg}({metric}_{agg}) AS {metric}_{agg}"
        for metric in _METRIC_COLUMNS
        for agg in ("min", "max")
    ),
    "sum(messages) AS messages",
)


def positions_5m(positions: DataFrame) -> DataFrame:
    """Build the five-minute rollup per receiver and non-anonymous sender, from which most other tables derive."""
    return merge_positions_5m(single_beacons(positions))


def single_beacons(positions: DataFrame) -> DataFrame:
    """Project each eligible beacon onto the five-minute rollup schema, without aggregating."""
    return positions.filter(
        f"{FROM_KNOWN_AIRCRAFT} OR ({FROM_STATION} AND {NOT_ANONYMOUS})"
    ).selectExpr(
        f"{bucket('ts', FIVE_MINUTES)} AS ts",
        *_LINK_KEYS,
        "ts AS ts_first",
        "ts AS ts_last",
        *COORDINATES,
        "altitude",
        *(
            f"{metric} AS {metric}_{agg}"
            for metric in _METRIC_COLUMNS
            for agg in ("min", "max")
        ),
        "1L AS messages",
    )


def merge_positions_5m(rollup_5m: DataFrame) -> DataFrame:
    """Merge partial five-minute aggregates computed from different parts of the feed."""
    return aggregate(rollup_5m, ["ts", *_LINK_KEYS], *_SUMMARY_AGGS)


def positions_sender_1d(rollup_5m: DataFrame) -> DataFrame:
    """Aggregate receptions by day, aircraft and station."""
    keys = [_DAY_BUCKET, "src_call", "receiver"]
    return aggregate(
        rollup_5m.filter(FROM_AIRCRAFT), keys, *_SUMMARY_AGGS, "count(*) AS buckets_5m"
    )


def positions_receiver_1d(rollup_5m: DataFrame) -> DataFrame:
    """Aggregate each station's own beacons by day and server, flagging whether its first and last positions differ."""
    first = "min(struct(ts_first, lon, lat, altitude))"
    last = "max(struct(ts_last, lon, lat, altitude))"
    return aggregate(
        rollup_5m.filter(STATION_PROTOCOL),
        [_DAY_BUCKET, "src_call", "receiver"],
        *_TIME_AND_LOCATION_AGGS,
        "sum(messages) AS messages",
        "count(*) AS buckets_5m",
        f"{first}.lon <> {last}.lon OR {first}.lat <> {last}.lat AS location_changed",
        f"{first}.altitude <> {last}.altitude AS altitude_changed",
    )


def statistics_sender_15m(rollup_5m: DataFrame) -> DataFrame:
    """Compute message and station counts, range and signal quality per aircraft, overall and by protocol."""
    return _aggregate_statistics(
        rollup_5m, subject="src_call", partner="receiver", partners="receivers"
    )


def statistics_receiver_15m(rollup_5m: DataFrame) -> DataFrame:
    """Compute message and aircraft counts, range and signal quality per station, overall and by protocol."""
    return _aggregate_statistics(
        rollup_5m, subject="receiver", partner="src_call", partners="senders"
    )


def _aggregate_statistics(
    rollup_5m: DataFrame, subject: str, partner: str, partners: str
) -> DataFrame:
    is_confirmed = "plausibility = 0 AND distance_max IS NOT NULL AND normalized_quality_max IS NOT NULL"
    metrics = ("distance", "normalized_quality")
    # Pre-aggregating to one row per partner and protocol turns the three exact distinct counts into plain counts.
    per_partner = aggregate(
        rollup_5m.filter(FROM_AIRCRAFT),
        [_QUARTER_HOUR_BUCKET, subject, partner, "dst_call"],
        "sum(messages) AS messages",
        "count(*) AS buckets_5m",
        *(f"max({metric}_max) AS {metric}" for metric in metrics),
        *(
            f"max({metric}_max) FILTER (WHERE {is_confirmed}) AS {metric}_confirmed"
            for metric in metrics
        ),
    )

    def pivot_by_protocol(agg_expr: str, prefix: str) -> list[str]:
        return [
            f"{agg_expr} FILTER (WHERE dst_call = '{p}') AS {prefix}_{p.lower()}"
            for p in AIRCRAFT_PROTOCOLS
        ]

    agg_exprs = [
        "sum(messages) AS messages",
        *pivot_by_protocol("sum(messages)", "messages"),
        *pivot_by_protocol("count(*)", partners),
    ]
    for metric in metrics:
        agg_exprs += [
            f"max({metric}) AS {metric}",
            *pivot_by_protocol(f"max({metric})", metric),
        ]
        agg_exprs += [f"max({metric}_confirmed) AS {metric}_confirmed"]
    return aggregate(
        per_partner, ["ts", subject], *agg_exprs, "sum(buckets_5m) AS buckets_5m"
    )


def radial_15m(positions: DataFrame) -> DataFrame:
    """Compute maximum range and quality per 30-degree sector of the bearing from sender to station."""
    return _aggregate_by_direction(positions, f"{sector('bearing', '180')} AS radial")


def relative_bearing_15m(positions: DataFrame) -> DataFrame:
    """Compute maximum range and quality per 30-degree sector relative to the course (the sender's antenna pattern)."""
    return _aggregate_by_direction(
        positions, f"{sector('bearing', '(360 - course)')} AS relative_bearing"
    )


def _aggregate_by_direction(positions: DataFrame, sector_expr: str) -> DataFrame:
    valid_receptions = positions.filter(
        f"{is_in('dst_call', DIRECTION_PROTOCOLS)} AND {NOT_ANONYMOUS} AND plausibility = 0 AND address IS NOT NULL"
        " AND bearing IS NOT NULL AND distance IS NOT NULL AND normalized_quality IS NOT NULL"
    )
    return aggregate(
        valid_receptions,
        [_QUARTER_HOUR_BUCKET, "src_call", "receiver", sector_expr],
        "max(distance) AS distance",
        "max(normalized_quality) AS normalized_quality",
        "count(*) AS messages",
    )


def original_address_15m(positions: DataFrame) -> DataFrame:
    """Return the latest state per sender name and physical device in each 15-minute bucket."""
    # Versions are sent only occasionally, and both are taken from the same beacon.
    latest_versions = "max(struct(ts, software_version, hardware_version)) FILTER (WHERE software_version IS NOT NULL)"
    return aggregate(
        positions.filter(FROM_KNOWN_AIRCRAFT).selectExpr("*", *COORDINATES),
        [_QUARTER_HOUR_BUCKET, "src_call", "original_address"],
        "max(ts) AS ts_last",
        *max_by_exprs(
            ["ts", *LOCATION_COLUMNS, *SETTING_COLUMNS],
            *LOCATION_COLUMNS,
            *SETTING_COLUMNS,
        ),
        *(f"({latest_versions}).{version} AS {version}" for version in VERSION_COLUMNS),
        "count(*) AS messages",
    )


def original_address_1d(rollup_15m: DataFrame) -> DataFrame:
    """Return the latest state per sender name and physical device for each day."""
    return aggregate(
        rollup_15m,
        [_DAY_BUCKET, "src_call", "original_address"],
        *(
            f"max_by({column}, ts) AS {column}"
            for column in ("ts_last", *LOCATION_COLUMNS, *SETTING_COLUMNS)
        ),
        *(
            f"max_by({version}, ts) FILTER (WHERE {version} IS NOT NULL) AS {version}"
            for version in VERSION_COLUMNS
        ),
        "sum(messages) AS messages",
        "count(*) AS buckets_15m",
    )


def statistics_dst_call_15m(positions: DataFrame) -> DataFrame:
    """Count messages per protocol and receiver across all traffic."""
    return aggregate(
        positions,
        [_QUARTER_HOUR_BUCKET, "dst_call", "receiver"],
        "count(*) AS messages",
    )


def receiver_setup_1h(positions: DataFrame) -> DataFrame:
    """Return the latest announced value of each setup tag per station and hour."""
    has_setup_tag = " OR ".join(
        f"startswith(unparsed, '{tag}: ')" for tag in SETUP_TAGS
    )
    announcements = positions.filter(
        f"{is_in('dst_call', SETUP_PROTOCOLS)} AND ({has_setup_tag})"
    ).selectExpr(
        "ts",
        "src_call",
        "substring_index(unparsed, ':', 1) AS tag",
        "substr(unparsed, length(tag) + 3) AS value",
    )
    latest_value_aggs = [
        f"max(IF(tag = '{tag}', struct(ts, value), NULL)).value AS {column}"
        for tag, column in SETUP_TAGS.items()
    ]
    return aggregate(
        announcements, [f"{bucket('ts', HOUR)} AS ts", "src_call"], *latest_value_aggs
    )
