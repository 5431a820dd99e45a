"""Upserts: insert new rows and resolve key conflicts with a configurable policy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class OnConflict:
    """Update ``columns`` (default: all) from the new row if ``when``, a predicate on ``old.*`` and ``new.*``, holds."""

    when: str = "true"
    columns: tuple[str, ...] = ()


REPLACE = OnConflict()
KEEP_EXISTING = OnConflict(when="false")


def replace_columns(*columns: str) -> OnConflict:
    return OnConflict(columns=columns)


def replace_if_greater(column: str) -> OnConflict:
    """Return a policy that replaces the whole row if the new value of ``column`` is greater."""
    return OnConflict(when=f"new.{column} > old.{column}")


def keep_column_max(column: str) -> OnConflict:
    """Return a policy that keeps the greater value of ``column`` and leaves the other columns unchanged."""
    return OnConflict(when=f"new.{column} > old.{column}", columns=(column,))


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    on_conflict: OnConflict,
) -> DataFrame:
    """Merge ``incoming`` into ``existing``, flagging inserted and updated rows in the ``written`` column.

    The keys must be non-null and unique on each side.
    """
    value_cols = [column for column in incoming.columns if column not in keys]
    update_cols = on_conflict.columns or value_cols
    value_struct = f"struct({', '.join(value_cols)})"
    joined = existing.selectExpr(*keys, f"{value_struct} AS old").join(
        incoming.selectExpr(*keys, f"{value_struct} AS new"), list(keys), "full"
    )
    unchanged_condition = " AND ".join(
        f"new.{column} <=> old.{column}" for column in update_cols
    )
    write_condition = f"old IS NULL OR (new IS NOT NULL AND ({on_conflict.when}) IS TRUE AND NOT ({unchanged_condition}))"

    def merge_expr(column: str) -> str:
        if column in keys:
            return column
        return f"IF({'written' if column in update_cols else 'old IS NULL'}, new.{column}, old.{column}) AS {column}"

    return joined.selectExpr("*", f"{write_condition} AS written").selectExpr(
        *map(merge_expr, incoming.columns), "written"
    )
