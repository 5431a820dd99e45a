"""Parse the four aircraft registries into typed tables with one row per 24-bit address.

Rows without a valid address are dropped. Deduplication keeps the first row for each address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from beaconry.functions.text import (
    SMALL_NUMBER,
    address_from_hex,
    hex_address,
    matches,
    cast_if_matches,
    parse_timestamp,
)
from beaconry.operators.relational import first_per_key, union_all
from beaconry.sources.json_lines import with_parsed_record
from beaconry.sources.schemas import WEGLIDE_RECORD

# Fixed-width fields that follow the address in a Flarmnet record, as (1-based start position, length).
FLARMNET_FIELDS = {
    "owner": (7, 21),
    "airport": (28, 21),
    "model": (49, 21),
    "registration": (70, 7),
    "cn": (77, 3),
    "radio": (80, 7),
}

_ISO_INSTANT = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})"
)


def _deduplicate_by_address(df: DataFrame) -> DataFrame:
    return first_per_key(df.filter("address IS NOT NULL"), ["address"], "line_no").drop(
        "line_no"
    )


def ddb(raw_df: DataFrame) -> DataFrame:
    """Parse the device database (DDB), which holds owners' tracking and identification opt-outs."""
    return _deduplicate_by_address(
        raw_df.filter("tracked IS NOT NULL AND identified IS NOT NULL").selectExpr(
            "line_no",
            f"{address_from_hex('device_id')} AS address",
            "CASE device_type WHEN 'I' THEN 1S WHEN 'F' THEN 2S WHEN 'O' THEN 3S END AS address_type",
            "nullif(aircraft_model, '') AS model",
            f"{cast_if_matches('aircraft_type', SMALL_NUMBER, 'smallint')} AS model_type",
            "nullif(registration, '') AS registration",
            "nullif(cn, '') AS cn",
            "tracked = 'N' AS is_notrack",
            "identified = 'N' AS is_noident",
        )
    )


def opensky(raw_df: DataFrame) -> DataFrame:
    """Parse the public OpenSky aircraft database."""
    return _deduplicate_by_address(
        raw_df.selectExpr(
            "line_no",
            f"{address_from_hex('icao24')} AS address",
            "registration",
            "manufacturername AS manufacturer",
            "model",
        )
    )


def weglide(raw_df: DataFrame) -> DataFrame:
    """Parse the WeGlide device list, flattening its nested JSON records."""
    return weglide_records(raw_df).drop("line_no")


def weglide_records(raw_df: DataFrame) -> DataFrame:
    """Return the same rows as :func:`weglide`, with the ``line_no`` of each source record."""
    records_df = with_parsed_record(raw_df, WEGLIDE_RECORD).filter(
        "schema_of_variant(record.id) = 'STRING'"
    )
    valid_until = parse_timestamp(
        "record.until", _ISO_INSTANT, "yyyy-MM-dd'T'HH:mm:ssXXX"
    )
    devices_df = records_df.selectExpr(
        "line_no",
        f"{address_from_hex('string(record.id)')} AS address",
        "nullif(record.name, '') AS registration",
        "nullif(record.competition_id, '') AS cn",
        "nullif(get_json_object(raw, '$.aircraft.name'), '') AS model",
        f"{valid_until} AS valid_until",
        "nullif(get_json_object(raw, '$.user.name'), '') AS pilot",
    )
    return first_per_key(
        devices_df.filter("address IS NOT NULL"), ["address"], "line_no"
    )


def flarmnet(raw_df: DataFrame) -> DataFrame:
    """Parse the Flarmnet owner registry from hex-encoded, fixed-width Latin-1 records."""
    records_df = raw_df.filter(matches("raw", "[0-9A-Fa-f]{172}")).selectExpr(
        "line_no", "decode(unhex(raw), 'ISO-8859-1') AS record"
    )
    field_exprs = [
        f"trim(substr(record, {start}, {length})) AS {name}"
        for name, (start, length) in FLARMNET_FIELDS.items()
    ]
    return _deduplicate_by_address(
        records_df.selectExpr(
            "line_no", f"{address_from_hex('left(record, 6)')} AS address", *field_exprs
        )
    )


def combined(
    ddb: DataFrame, opensky: DataFrame, weglide: DataFrame, flarmnet: DataFrame
) -> DataFrame:
    """Union the four registries into a lookup table with one row per registry and address."""
    return union_all(
        registry_df.selectExpr(
            f"'{source}' AS source",
            "address",
            f"{hex_address('address')} AS hex_address",
            "registration",
            cn_expr,
            "model",
        )
        for source, registry_df, cn_expr in [
            ("DDB", ddb, "cn"),
            ("OpenSky", opensky, "string(NULL) AS cn"),
            ("WeGlide", weglide, "cn"),
            ("Flarmnet", flarmnet, "nullif(cn, '') AS cn"),
        ]
    )
