"""Compare two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from beaconry.operators.relational import aggregate

CHANGE_TYPES = ("inserted", "deleted", "updated", "unchanged")


def checksum(columns: Sequence[str]) -> str:
    """Return a SQL aggregate that hashes a set of distinct rows. ``xxhash64`` skips nulls, so null flags are hashed too."""
    return f"bit_xor(xxhash64({', '.join(f'{column}, {column} IS NULL' for column in columns)}))"


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows present in only one snapshot. ``is_new`` is true for rows from ``after``."""
    combined = before.selectExpr(*after.columns, "false AS side").union(
        after.selectExpr("*", "true AS side")
    )
    flagged = aggregate(
        combined, after.columns, "any(side) AS is_new", "any(NOT side) AS is_old"
    )
    return flagged.filter("is_new <> is_old").drop("is_old")


def classify_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Return each key's ``outcome``, one of ``CHANGE_TYPES``. Keys must be non-null and unique in each snapshot.

    Comparisons are null-safe, and floating-point values within a relative ``tolerance`` count as equal.
    """
    value_types = {name: dtype for name, dtype in after.dtypes if name not in keys}

    def is_unchanged(name: str) -> str:
        within_tolerance = f"try_divide(abs(old.{name} - new.{name}), greatest(abs(old.{name}), abs(new.{name}))) <= {tolerance}D"
        return f"(old.{name} <=> new.{name} OR {within_tolerance if value_types[name] in ('float', 'double') else 'false'})"

    value_struct = f"struct({', '.join(value_types)})"
    joined = before.selectExpr(*keys, f"{value_struct} AS old").join(
        after.selectExpr(*keys, f"{value_struct} AS new"), list(keys), "full"
    )
    change_type = f"""CASE WHEN old IS NULL THEN 'inserted'
                       WHEN new IS NULL THEN 'deleted'
                       WHEN {" AND ".join(map(is_unchanged, value_types)) or "true"} THEN 'unchanged'
                       ELSE 'updated' END"""
    return joined.selectExpr(*keys, f"{change_type} AS outcome")
