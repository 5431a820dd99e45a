"""Overview tables stored in a stable sort order for keyset pagination."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import TYPE_CHECKING, Any

from pyspark.sql import DataFrame

from beaconry.functions.time import UNBOUNDED_SPAN, EPOCH, Span, to_micros
from beaconry.operators.ordering import SortKey, after, with_row_number
from beaconry.plans.tables import Snapshot, Table
from beaconry.storage.scratch import Stage, stage, staging_area

if TYPE_CHECKING:
    from beaconry.plans.warehouse import Warehouse

# Each listing stores a sparse index of up to this many evenly spaced sort keys, so a page scans only one row range.
SIGNPOSTS = 256


@dataclass(frozen=True, eq=False, kw_only=True)
class Listing(Snapshot):
    """A table's rows, numbered by ``seq`` in ascending order of the ``order`` columns, which must form a unique key.

    Nulls sort last, and strings sort by code point.
    """

    order: tuple[str, ...]

    @classmethod
    def of(cls, table: Table, *order: str) -> Listing:
        def add_row_numbers(df: DataFrame, stage_fn: Stage = stage) -> DataFrame:
            return with_row_number(
                df, [SortKey(column).order for column in order], keep=stage_fn
            )

        return cls(add_row_numbers, (table,), name=f"{table.name}_listing", order=order)

    def refresh(
        self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN, on_demand: bool = False
    ) -> None:
        with staging_area(warehouse.spark) as stage_fn:
            df = self.build(self.inputs[0].read(warehouse), stage_fn)
            stride = df.count() // SIGNPOSTS + 1
            sparse_index = sorted(
                map(
                    _to_comparable_key,
                    df.filter(f"seq % {stride} = 0").select(*self.order).collect(),
                )
            )
            progress = {
                "stretch": stride,
                "signposts": sparse_index,
                "on_demand": on_demand,
            }
            warehouse.stored(self).replace(df.sortWithinPartitions("seq"), progress)

    def page(
        self, warehouse: Warehouse, size: int, cursor: Sequence[Any] | None = None
    ) -> DataFrame:
        """Return the page after ``cursor``, the ``order`` values of the last row seen, or the first page if omitted.

        That row need not still exist, so pagination neither skips nor repeats rows when the listing is refreshed.
        """
        stored = warehouse.stored(self)
        sort_keys = [SortKey(column) for column in self.order]
        progress = None
        # Retry until the rows and the sparse index come from the same table version.
        while progress != (progress := stored.progress()):
            df = stored.read()
        index_position = 0
        if cursor is not None:
            df = df.filter(after(sort_keys, cursor))
            index_position = bisect_right(
                progress["signposts"], _to_comparable_key(cursor)
            )
        start = index_position * progress["stretch"]
        return (
            df.filter(f"seq > {start} AND seq < {start + progress['stretch'] + size}")
            .orderBy("seq")
            .limit(size)
        )


def _to_comparable_key(key: Sequence[Any]) -> list[list]:
    """Convert a sort key to plain Python values that compare in listing order. As in Spark, naive times are local."""
    values = (
        (
            to_micros(value.astimezone(UTC) - EPOCH)
            if isinstance(value, datetime)
            else value
        )
        for value in key
    )
    return [[value is None, value] for value in values]
