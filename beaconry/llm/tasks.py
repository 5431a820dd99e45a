"""Run this package's functions on Arrow batches inside Spark tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beaconry.shipping import ship_package

# Intermediate arrays use about 30 times as much memory as the text in a batch.
BATCH_BYTES = 4 << 20
# Output batch size for results that are produced row by row.
RESULT_ROWS = 10_000

Batches = Iterator[pa.RecordBatch]

_worker_cache: dict[Hashable, Any] = {}


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Iterable]],
    schema: str,
    holds: Hashable = None,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields its output columns as lists, NumPy arrays or Arrow arrays.

    Spark reuses Python workers across stages and jobs, and their memory is in addition to the executor heap.
    Each task therefore evicts whatever earlier tasks cached with :func:`get_or_load`, unless its key equals
    ``holds``, and returns freed memory to the OS.
    """
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        _evict_cache_except(holds)
        for columns in func(batch for batch in batches if len(batch)):
            arrays = [
                _as_array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def get_or_load(key: Hashable, load: Callable[[Any], Any]) -> Any:
    """Return ``load(key)``, cached per worker until another key is requested or a task that does not need it runs."""
    _evict_cache_except(key)
    if key not in _worker_cache:
        _worker_cache[key] = load(key)
    return _worker_cache[key]


def _evict_cache_except(key: Hashable) -> None:
    if _worker_cache and key not in _worker_cache:
        _worker_cache.clear()
        _release_memory()


def _release_memory() -> None:
    """Return freed memory to the OS. Arrow's memory pool and glibc would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Iterate over the rows of all batches as tuples."""
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def split_text_batches(batches: Batches, max_bytes: int = BATCH_BYTES) -> Batches:
    """Split batches so that each contains at most ``max_bytes`` of ``text``, plus one document."""
    for batch in batches:
        for start, stop in iter_run_bounds(
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // max_bytes
        ):
            yield batch.slice(start, stop - start)


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, stop)`` indices of each run of equal values."""
    return pairwise([*np.flatnonzero(run_start_mask(values)).tolist(), len(values)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _as_array(column, data_type: pa.DataType) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )
