"""Helpers to repair a stored table for selected senders or stations without affecting the others."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from beaconry.functions.text import is_in
from beaconry.functions.time import Span, bucket, from_micros, utc
from beaconry.operators.differences import diff_rows
from beaconry.operators.relational import aggregate, skew_join
from beaconry.storage.scratch import materialize, stage
from beaconry.storage.table import StoredTable

# Maximum number of names to inline in a filter predicate.
MAX_PUSHDOWN_NAMES = 500


@dataclass(frozen=True)
class NameFilter:
    """Filters rows by name, using predicate pushdown for a small set (``few``) or a join for a large one (``many``)."""

    few: Sequence[str] | None = None
    many: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame) -> NameFilter:
        names_df = df.toDF("name").filter("name IS NOT NULL").distinct()
        names = [name for (name,) in names_df.take(MAX_PUSHDOWN_NAMES + 1)]
        return (
            cls(few=names)
            if len(names) <= MAX_PUSHDOWN_NAMES
            else cls(many=stage(names_df))
        )

    def hint(self, column: str = "src_call") -> str:
        """Return a pushdown predicate for the names. It matches every row if there are too many to inline."""
        return (
            "true"
            if self.few is None
            else is_in(column, self.few) if self.few else "false"
        )

    def only(self, df: DataFrame, column: str = "src_call") -> DataFrame:
        return (
            df.filter(self.hint(column))
            if self.many is None
            else self._joined(df, column, "semi")
        )

    def without(self, df: DataFrame, column: str = "src_call") -> DataFrame:
        return (
            df.filter(f"NOT {self.hint(column)}")
            if self.many is None
            else self._joined(df, column, "anti")
        )

    def _joined(self, df: DataFrame, column: str, how: str) -> DataFrame:
        return skew_join(df, self.many.toDF(column), [column], how).select(df.columns)


ALL_NAMES = NameFilter()


def replace_rows(
    table: StoredTable, old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> int:
    """Atomically replace a table's ``old_df`` rows with ``new_df`` and return the number of new rows.

    Only the time buckets (grains) that differ are rewritten, and their revision is recorded
    for downstream tables. Keys must be non-null and unique.
    """
    diff_df = materialize(diff_rows(old_df, new_df))
    grain = table.layout.grain
    buckets = aggregate(
        diff_df,
        [f"unix_micros({bucket(table.layout.time, grain)})"],
        "count_if(is_new)",
    ).collect()
    if starts := [from_micros(start) for start, _ in buckets]:
        revisions = dict.fromkeys(
            (start.isoformat() for start in starts), last_revision(table) + 1
        )
        table.revise(
            [Span(start, start + grain) for start in starts],
            diff_df.filter("is_new").drop("is_new"),
            lambda target, updates: updates.unionByName(
                target.join(diff_df.select(*keys), list(keys), "anti")
            ),
            {"revised": table.progress().get("revised", {}) | revisions},
        )
    return sum(count for _, count in buckets)


def last_revision(table: StoredTable) -> int:
    """Return the latest revision number, which :func:`replace_rows` increments whenever it changes the table."""
    return max(table.progress().get("revised", {}).values(), default=0)


def revised_since(table: StoredTable, revision: int) -> list[Span]:
    revisions = table.progress().get("revised", {})
    return [
        Span(start, utc(start) + table.layout.grain)
        for start, number in revisions.items()
        if number > revision
    ]
