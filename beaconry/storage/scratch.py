"""Checkpoint and stage intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from beaconry.storage.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

LOW_RESOURCE_SETTINGS = {
    # Clean up shuffle files as soon as a write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is held off-heap, with a second copy in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

# Small row groups, with size checks from the first row on, limit reader and writer memory use for very wide rows.
STAGING_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
}

# A task sorts its input split uncompressed, which for beacons takes over ten times the Parquet size.
SORTED_SPLIT_BYTES = 16 << 20

Stage = Callable[[DataFrame], DataFrame]

_settings_lock = Lock()
_saved_settings: dict[tuple, list[dict[str, str]]] = defaultdict(list)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, setting it on the SparkContext if needed.

    In local mode only, fall back to a temporary folder when none is configured.
    """
    sc = spark.sparkContext
    current_folder = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or current_folder
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="beaconry-")
    if not current_folder:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_folder(spark)).make_temporary("beaconry")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Like :func:`materialize`, but use Parquet for compression, column pruning and planner size statistics."""
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/{uuid4().hex}"
    with use_low_resource_settings(spark):
        rows.write.options(**STAGING_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Stage]:
    """Yield a :func:`stage` function whose tables are deleted when the context exits."""
    with Folder(spark, get_checkpoint_folder(spark)).temporary("beaconry") as folder:
        yield partial(stage, folder=folder)


def use_low_resource_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that temporarily applies ``LOW_RESOURCE_SETTINGS``."""
    return applied(spark, LOW_RESOURCE_SETTINGS)


def get_sort_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap input splits at a size a task can sort in memory. Row groups are never split."""
    config_key = "spark.sql.files.maxPartitionBytes"
    java_utils = getattr(
        spark.sparkContext._jvm, "org.apache.spark.network.util.JavaUtils"
    )
    return {
        config_key: str(
            min(
                java_utils.byteStringAsBytes(spark.conf.get(config_key)),
                SORTED_SPLIT_BYTES,
            )
        )
    }


@contextmanager
def applied(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings, restoring them when the last thread overriding the same keys exits its context."""
    with _settings_lock:
        settings_stack = _saved_settings[spark, *settings]
        settings_stack.append({key: spark.conf.get(key) for key in settings})
        _apply_settings(spark, settings)
    try:
        yield
    finally:
        with _settings_lock:
            _apply_settings(spark, settings_stack.pop())


def _apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
