"""Parse the manually maintained lookup files into typed tables. Malformed lines are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beaconry.functions.text import (
    DECIMAL,
    SMALL_NUMBER,
    address_from_hex,
    matches,
    cast_if_matches,
)
from beaconry.operators.relational import first_per_key

AIRCRAFT_TYPE_COUNT = 16
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _lines(
    rows: DataFrame, file_name: str, *column_names: str, further: int = 0
) -> DataFrame:
    """Select a file's lines that have the expected cell count and extract the leading cells as named columns."""
    return rows.filter(
        f"file_name = '{file_name}' AND size(cells) = {len(column_names) + further}"
    ).selectExpr(
        "row_no",
        *(f"get(cells, {index}) AS {name}" for index, name in enumerate(column_names)),
        *(
            [f"slice(cells, {len(column_names) + 1}, {further}) AS further"]
            if further
            else []
        ),
    )


def address_blocks(rows: DataFrame) -> DataFrame:
    """Return the 24-bit address ranges assigned to each country."""
    limit_exprs = [
        f"{address_from_hex(column)} AS {column}"
        for column in ("lower_limit", "upper_limit")
    ]
    return (
        _lines(
            rows, "iso2_icao24bit.csv", "iso2", "country", "lower_limit", "upper_limit"
        )
        .selectExpr("row_no", "iso2", *limit_exprs)
        .filter("iso2 <> '' AND lower_limit IS NOT NULL AND upper_limit IS NOT NULL")
    )


def registration_rules(rows: DataFrame) -> DataFrame:
    """Return national registration patterns and the aircraft types allowed for each."""
    has_valid_types = f"forall(further, cell -> cell IS NULL OR {matches('cell', f'{SMALL_NUMBER}|')})"
    types_expr = "cast(filter(further, cell -> cell <> '') AS array<smallint>)"
    return (
        _lines(
            rows,
            "iso2_registration_regex.csv",
            "iso2",
            "regex",
            "description",
            further=AIRCRAFT_TYPE_COUNT,
        )
        .filter(f"iso2 IS NOT NULL AND regex IS NOT NULL AND {has_valid_types}")
        .selectExpr("* EXCEPT (further)", f"{types_expr} AS aircraft_types")
    )


def firmware_expiry(rows: DataFrame) -> DataFrame:
    """Return the release and expiry dates of each firmware version."""
    date_exprs = [
        f"{cast_if_matches(column, _DATE, 'date')} AS {column}"
        for column in ("release_date", "expiry_date")
    ]
    versions_df = _lines(
        rows, "flarm_expiry.csv", "version", "release_date", "expiry_date"
    ).selectExpr(
        "row_no",
        f"{cast_if_matches('version', DECIMAL, 'double')} AS version",
        *date_exprs,
    )
    return first_per_key(versions_df.dropna(), ["version"], "row_no")


def hardware_models(rows: DataFrame) -> DataFrame:
    """Return the device type, manufacturer and model for each hardware code."""
    models_df = _lines(
        rows, "flarm_hardware.csv", "hwver", "devtype", "manufacturer", "model"
    ).selectExpr(
        "row_no",
        f"{cast_if_matches('hwver', SMALL_NUMBER, 'int')} AS hwver",
        "devtype",
        "manufacturer",
        "model",
    )
    return first_per_key(models_df.dropna(), ["hwver"], "row_no")


def station_equipment(rows: DataFrame) -> DataFrame:
    """Return the curated equipment list for each station."""
    equipment_df = _lines(
        rows,
        "receiver_setup.csv",
        "receiver",
        "antenna",
        "rf_filter",
        "amplifier",
        "dongle",
    )
    return first_per_key(
        equipment_df.filter("receiver IS NOT NULL"), ["receiver"], "row_no"
    )
