"""Cross-check the aircraft registries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beaconry.functions.text import quote
from beaconry.operators.components import connected_components
from beaconry.operators.matching import match_first_pattern, match_first_range
from beaconry.operators.relational import aggregate, skew_join
from beaconry.storage.scratch import materialize

# Pattern that every valid registration must contain.
GENERIC_REGISTRATION = "[A-Z0-9]{1,2}-[A-Z0-9]{3,4}|N[A-Z0-9]{1,5}"

# Allowed aircraft types for a device database entry. A model match takes precedence over the model class.
TYPES_BY_MODEL = {
    (2, "Towplane"): [2],
    (6, "HangGlider"): [6],
    (6, "Paraglider"): [7],
    (6, "UFO"): [10],
    (6, "Balloon"): [11],
    (6, "Ground Station"): [14, 15],
    (6, "Unknown"): [0],
}
TYPES_BY_CLASS = {1: [1, 2], 2: [2, 8, 9], 3: [2, 8], 4: [3], 5: [13]}


def check_aircraft_types(reported: str, allowed: str) -> str:
    """Build SQL comparing two arrays of aircraft types. ``[0]`` is a wildcard: mismatches yield ``GENERIC``."""
    return f"""CASE WHEN {reported} IS NULL OR {allowed} IS NULL THEN ''
                    WHEN arrays_overlap({reported}, {allowed}) THEN 'OK'
                    WHEN {allowed} = array(0S) THEN 'GENERIC'
                    ELSE 'ERROR' END"""


def _allowed_types_expr() -> str:
    cases = {
        f"model_type = {model_type} AND model = {quote(model)}": types
        for (model_type, model), types in TYPES_BY_MODEL.items()
    }
    cases |= {
        f"model_type = {model_type}": types
        for model_type, types in TYPES_BY_CLASS.items()
    }
    branches = " ".join(
        f"WHEN {cond} THEN array({', '.join(map(str, types))})"
        for cond, types in cases.items()
    )
    return f"cast(CASE {branches} END AS array<smallint>)"


def audit(ddb: DataFrame, rules: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each registered device to its registration rule and address block, and validate it against them."""
    counts = aggregate(
        ddb.filter("registration IS NOT NULL"),
        ["registration"],
        "count(*) AS registration_holders",
    )
    registrations = counts.join(
        match_first_pattern(counts, "registration", rules, "rule"),
        "registration",
        "left",
    )
    with_blocks = ddb.join(
        match_first_range(ddb, "address", blocks, "block"), "address", "left"
    )
    return skew_join(with_blocks, registrations, ["registration"]).selectExpr(
        *ddb.columns,
        "registration_holders",
        "rule.row_no AS rule_row_no",
        "rule.regex",
        "rule.description",
        "rule.iso2 AS registration_iso2",
        "rule.aircraft_types AS registration_types",
        "block.iso2 AS block_iso2",
        f"{_allowed_types_expr()} AS ddb_types",
        f"""CASE WHEN NOT rlike(registration, {quote(GENERIC_REGISTRATION)}) THEN 'ERROR'
                 WHEN rule IS NULL THEN 'WARNING' ELSE 'OK' END AS check_valid""",
        "CASE rule.iso2 = block.iso2 WHEN true THEN 'OK' WHEN false THEN 'ERROR' ELSE '' END AS check_country",
        f"{check_aircraft_types('ddb_types', 'registration_types')} AS check_types",
    )


def address_blocks(ddb: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each registered device to the first listed block that contains its address, if any."""
    return ddb.join(
        match_first_range(ddb, "address", blocks, "block"), "address", "left"
    ).selectExpr(
        "address",
        "address_type",
        "block.row_no AS block_row_no",
        "block.iso2 AS block_iso2",
        "block.lower_limit",
        "block.upper_limit",
    )


def audit_overview(audited: DataFrame) -> DataFrame:
    """Build the user-facing audit report, listing all addresses that share a device's registration.

    The total size of these lists is quadratic in the number of devices per registration, so other
    jobs use the underlying audit, which stores only the count.
    """
    addresses_by_registration = aggregate(
        audited.filter("registration IS NOT NULL"),
        ["registration"],
        "sort_array(collect_list(address)) AS registration_addresses",
    )
    return skew_join(audited, addresses_by_registration, ["registration"]).selectExpr(
        "address",
        "registration",
        "rule_row_no",
        "registration_iso2",
        "registration_types",
        "block_iso2",
        "registration_addresses",
        "ddb_types",
        "check_valid",
        "check_country",
        "check_types",
    )


def resolve_aircraft_identities(registrations: DataFrame) -> DataFrame:
    """Group addresses that are transitively linked by shared registrations, across all registries."""
    entries = materialize(
        registrations.selectExpr(
            "address", "nullif(registration, '') AS registration"
        ).distinct()
    )
    # Linking each address to its registration's minimum address yields the same components as linking all pairs.
    min_addresses = aggregate(
        entries.filter("registration IS NOT NULL"),
        ["registration"],
        "min(address) AS b",
    )
    components = connected_components(
        skew_join(entries, min_addresses, ["registration"], "inner").selectExpr(
            "address AS a", "b"
        )
    )
    members = entries.join(
        components.withColumnRenamed("node", "address"), "address", "left"
    ).selectExpr("address", "registration", "coalesce(component, address) AS component")
    identities = aggregate(
        members,
        ["component"],
        "min(address) AS identity_id",
        "count(DISTINCT address) AS addresses",
        "count(DISTINCT registration) AS registrations",
    )
    addresses = members.select("address", "component").distinct()
    return skew_join(addresses, identities, ["component"], "inner").drop("component")
