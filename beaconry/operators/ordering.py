"""Global row numbering and keyset pagination for tables of any size.

An unpartitioned window sorts all rows in one task. Instead, rows are range-partitioned by the sort key,
and each partition is sorted and counted independently, then offset by the row counts of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from beaconry.operators.relational import unique_column_name
from beaconry.storage.scratch import Stage, stage

# ``monotonically_increasing_id`` stores the per-partition row index in this many low bits, and the partition ID above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class SortKey:
    """A column to sort by. As in PostgreSQL, and unlike in Spark, null sorts as greater than any value."""

    column: str
    descending: bool = False

    @property
    def order(self) -> Column:
        return (
            desc_nulls_first(self.column)
            if self.descending
            else asc_nulls_last(self.column)
        )

    def beyond(self, value: Any) -> Column:
        """Return a predicate for rows that sort strictly after ``value``."""
        column = col(self.column)
        if value is None:
            return column.isNotNull() if self.descending else lit(False)
        return (
            column < lit(value)
            if self.descending
            else (column > lit(value)) | column.isNull()
        )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "seq",
    keep: Stage = stage,
) -> DataFrame:
    """Add consecutive 1-based row numbers as ``output_col``, ordered by ``order_by``. Ties are broken arbitrarily.

    Even a large group of ties is spread across partitions. The sorted partitions are staged with ``keep``,
    so row numbers are stable across repeated reads and executor loss.
    """
    source_partition_col = unique_column_name("origin", df)
    sorted_df = (
        df.withColumn(source_partition_col, spark_partition_id())
        .orderBy(*order_by, source_partition_col)
        .drop(source_partition_col)
    )
    staged_df = keep(sorted_df.withColumn(output_col, monotonically_increasing_id()))

    # Collects only one row per shuffle partition.
    partition_sizes = dict(
        staged_df.groupBy(shiftright(output_col, _ROW_BITS)).count().collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[int(shiftright({output_col}, {_ROW_BITS}))]"
    return staged_df.withColumn(
        output_col, expr(f"{offset_expr} + {output_col} % {1 << _ROW_BITS}")
    )


def after(keys: Sequence[SortKey], last_seen: Sequence[Any]) -> Column:
    """Return a predicate for rows that sort after ``last_seen``, using comparisons that support predicate pushdown."""
    predicate = lit(False)
    for key, value in reversed(list(zip(keys, last_seen, strict=True))):
        predicate = key.beyond(value) | (
            col(key.column).eqNullSafe(lit(value)) & predicate
        )
    return predicate
