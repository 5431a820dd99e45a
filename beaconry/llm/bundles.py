"""Shuffle billions of small records as compressed bundles.

One Spark row per word would take several times the size of the corpus on disk. Instead, tasks
store records as the columns of an int64 matrix whose first row holds each record's destination,
and emit one Spark row per destination with the columns ``destination`` and ``bundle``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, groupby

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from beaconry.llm.hashing import fold_columns, hash_columns
from beaconry.llm.tasks import Batches, map_batches, iter_run_bounds
from beaconry.operators.relational import union_all

BUNDLE_SCHEMA = "destination long, bundle binary"
RECORDS_PER_SHARD = 1 << 20
# Maximum number of bundles per matrix. More destinations require multiple shuffle rounds.
FAN_OUT = 1024


def choose_shard_count(spark: SparkSession, num_records: int) -> int:
    """Choose a shard count that keeps shards small and provides enough parallelism for the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        num_records // RECORDS_PER_SHARD + 1,
    )


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Hash each column of ``keys`` to a shard id.

    Columns sorted by ``assign_shards(keys, 2 ** 32)`` are also sorted by shard for any other shard count.
    """
    return ((hash_columns(keys) >> 32) * num_shards >> 32).view(np.int64)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns in order of first appearance, and each input column's index into them."""
    group_ids, hashes = pd.factorize(fold_columns(keys))
    unique_indices = np.empty(len(hashes), np.int64)
    unique_indices[group_ids] = np.arange(len(group_ids))
    return keys.take(unique_indices, axis=1), group_ids


def reduce_by_key(
    reducer: np.ufunc, group_ids: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute the sum, minimum or maximum per group, using the indices from :func:`distinct` as group ids."""
    results = np.zeros(group_ids.max(initial=-1) + 1, values.dtype)
    if reducer.identity is None:
        results[group_ids] = values
    reducer.at(results, group_ids, values)
    return results


def scatter_bundles(
    df: DataFrame,
    emit: Callable[[Batches], Iterable[np.ndarray]],
    num_destinations: int,
) -> DataFrame:
    """Bundle the matrices that ``emit`` produces from ``df`` by destination, preserving each matrix's record order."""
    num_rounds = next(n for n in count(1) if FAN_OUT**n >= num_destinations)
    fan_out = next(n for n in count(1) if n**num_rounds >= num_destinations)
    spans = [
        fan_out**remaining_rounds for remaining_rounds in reversed(range(num_rounds))
    ]
    bundles_df = map_batches(df, partial(_scatter, emit, spans[0]), BUNDLE_SCHEMA)
    for span in spans[1:]:
        bundles_df = map_batches(
            gather_bundles(bundles_df),
            partial(_scatter, _read_relayed_matrices, span),
            BUNDLE_SCHEMA,
        )
    return bundles_df


def gather_bundles(*inputs: DataFrame) -> DataFrame:
    """Union the inputs, then repartition and sort by destination so tasks can read them with :func:`arrivals`."""
    tagged_dfs = (
        df.toDF("destination", "bundle").withColumn("input", lit(i))
        for i, df in enumerate(inputs)
    )
    return (
        union_all(tagged_dfs)
        .repartition("destination")
        .sortWithinPartitions("destination")
    )


def arrivals(batches: Batches, inputs: int = 1) -> Iterator[tuple]:
    """Yield ``(destination, *matrices)`` tuples with one matrix per input of :func:`gather_bundles`.

    A matrix is None if its input has no bundles for that destination.
    """
    rows = (
        row
        for batch in batches
        for row in zip(batch[0].to_pylist(), batch[1], batch[2].to_pylist())
    )
    for destination, bundles in groupby(rows, key=lambda row: row[0]):
        matrices = [[] for _ in range(inputs)]
        for _, bundle, input_index in bundles:
            matrices[input_index].append(unpack_bundle(bundle.as_py()))
        matrices = [np.hstack(parts) if parts else None for parts in matrices]
        yield destination, *matrices


def unpack_rows(batches: Batches) -> Iterator[tuple]:
    """Deserialize each ``(destination, *bundles)`` row into ``(destination, *matrices)``."""
    for batch in batches:
        for destination, *bundles in zip(*batch.columns):
            yield destination.as_py(), *(
                unpack_bundle(bundle.as_py()) for bundle in bundles
            )


def pack(matrix: np.ndarray) -> bytes:
    """Serialize a matrix as zstd-compressed byte planes, using the minimum byte width for each row."""
    matrix = np.ascontiguousarray(matrix, "<i8")
    widths = [
        (int(row_max).bit_length() + 7) // 8 or 1
        for row_max in matrix.view("<u8").max(axis=1, initial=0)
    ]
    planes = [
        row.view(np.uint8)[byte::8]
        for row, width in zip(matrix, widths)
        for byte in range(width)
    ]
    return bytes([len(widths), *widths]) + zstandard.compress(np.concatenate(planes), 1)


def unpack_bundle(bundle: bytes) -> np.ndarray:
    widths = bundle[1 : 1 + bundle[0]]
    planes = np.frombuffer(
        zstandard.decompress(bundle[1 + len(widths) :]), np.uint8
    ).reshape(sum(widths), -1)
    matrix = np.zeros((len(widths), planes.shape[1]), "<i8")
    byte_views = (
        row.view(np.uint8)[byte::8]
        for row, width in zip(matrix, widths)
        for byte in range(width)
    )
    for byte_view, plane in zip(byte_views, planes):
        byte_view[:] = plane
    return matrix


def _read_relayed_matrices(batches: Batches) -> Iterator[np.ndarray]:
    return (matrix for _, matrix in arrivals(batches))


def _scatter(
    emit: Callable[[Batches], Iterable[np.ndarray]], span: int, batches: Batches
) -> Iterator[zip]:
    """Split each matrix into one bundle per range of ``span`` consecutive destinations.

    Each bundle is routed to a fixed offset within its range, derived from the task's partition id.
    """
    offset = TaskContext.get().partitionId() % span
    for matrix in emit(batches):
        if not matrix.size:
            continue
        range_ids = matrix[0] // span
        order = np.argsort(
            (range_ids - range_ids.min()).astype(np.uint16), kind="stable"
        )
        bundles = [
            (
                range_ids[order[start]] * span + offset,
                pack(matrix.take(order[start:stop], axis=1)),
            )
            for start, stop in iter_run_bounds(range_ids[order])
        ]
        yield zip(*bundles)
