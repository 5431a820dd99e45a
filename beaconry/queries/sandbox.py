"""A temporary warehouse scoped to the lifetime of the Spark application."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from beaconry.functions.time import UNBOUNDED_SPAN, Span
from beaconry.plans.tables import Input, Table
from beaconry.plans.warehouse import Warehouse
from beaconry.storage.scratch import create_scratch_folder

# A fixed default reference time keeps queries with lookback windows reproducible.
DEFAULT_AS_OF = datetime(2025, 5, 11, tzinfo=UTC)


def create_sandbox_warehouse(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> Warehouse:
    return Warehouse(spark, data_dir, create_scratch_folder(spark), as_of)


def stored(
    spark: SparkSession, data_dir: str, table: Table, span: Span = UNBOUNDED_SPAN
) -> DataFrame:
    """Refresh a table for a time span (the whole input by default) and read it back from storage."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    warehouse.refresh(table, span=span)
    return warehouse.stored(table).read()


def read_sandbox_table(
    spark: SparkSession, data_dir: str, source: Input, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Read a table, materializing only what it requires."""
    (df,) = create_sandbox_warehouse(spark, data_dir, as_of).prepare(source)
    return df
