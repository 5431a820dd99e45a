"""Helpers for aggregating and joining with SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of narrow rows per task, used wherever group sizes are checked.
ROWS_PER_TASK = 1_000_000


def aggregate(df: DataFrame, keys: Iterable[str], *agg_exprs: str) -> DataFrame:
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def max_by_exprs(order: Sequence[str], *columns: str) -> list[str]:
    """Build aggregate expressions that select ``columns`` from each group's maximum row by ``order``.

    Nulls sort lowest, and ``columns`` defaults to ``order``. Unlike a ranking window, this is partially
    aggregated before the shuffle, so a very large group adds no extra cost.
    """
    return _extreme_by_exprs("max", order, columns)


def min_by_exprs(order: Sequence[str], *columns: str) -> list[str]:
    """Like :func:`max_by_exprs`, but for each group's minimum row."""
    return _extreme_by_exprs("min", order, columns)


def _extreme_by_exprs(
    agg_func: str, order: Sequence[str], columns: Sequence[str]
) -> list[str]:
    fields = ", ".join(dict.fromkeys([*order, *columns]))
    return [
        f"{agg_func}(struct({fields})).{column} AS {column}"
        for column in columns or order
    ]


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_col``."""
    value_cols = [column for column in df.columns if column not in keys]
    return aggregate(df, keys, *min_by_exprs([order_col], *value_cols))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution can split a hot key across many tasks.

    Spark only splits skewed partitions if both sides come straight from a shuffle and nothing downstream
    relies on its partitioning, which fails whenever an adjacent step groups by the same keys. The extra
    join key forces a dedicated shuffle. A side that turns out to be small is still broadcast.
    """
    dtypes = dict(left.dtypes)
    hash_col = unique_column_name("spread", left, right)
    hash_expr = f"hash({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)}) AS {hash_col}"
    return (
        left.selectExpr("*", hash_expr)
        .join(right.selectExpr("*", hash_expr), [hash_col, *keys], how)
        .drop(hash_col)
    )


def rows_per_chunk(df: DataFrame, row_count: int, max_rows: int) -> int:
    """Return a chunk size that gives each shuffle partition several chunks, capped at ``max_rows``."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(row_count // (4 * num_partitions) + 1, max_rows)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of the DataFrames uses."""
    existing_cols = {column.lower() for df in dfs for column in df.columns}
    while name in existing_cols:
        name += "_"
    return name


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with each row's occurrence count in ``copies``."""
    return aggregate(df, df.columns, "count(*) AS copies")


def expand_duplicates(df: DataFrame, chunk: int = 10_000) -> DataFrame:
    """Repeat each row ``copies`` times, numbered by ``copy`` from 1.

    Only the rare rows with more than ``chunk`` copies are shuffled: they are split into chunks and repartitioned.
    """
    small_df = df.filter(f"copies <= {chunk}").selectExpr("*", "0L AS skipped")
    chunked_df = df.filter(f"copies > {chunk}").selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {chunk}L)) AS skipped"
    )
    return small_df.union(chunked_df.repartition(*chunked_df.columns)).selectExpr(
        "* EXCEPT (skipped)",
        f"explode(sequence(skipped + 1, least(skipped + {chunk}, copies))) AS copy",
    )


def evaluate_once(**columns: str) -> str:
    """Build a select expression that evaluates expensive columns once, even if later steps filter on or reuse them.

    The optimizer inlines a plain expression at every use, until the generated code is too
    large for the JVM to compile. Wrapping it in a generator acts as an optimization barrier.
    """
    return f"inline(array(struct({', '.join(f'{expr} AS {name}' for name, expr in columns.items())})))"
