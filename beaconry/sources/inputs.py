"""Locate and read the raw inputs in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beaconry.session import load_stream_with_settings
from beaconry.sources.downloads import DOWNLOADS
from beaconry.sources.schemas import SCHEMAS
from beaconry.storage.files import UNLIMITED_FILE_AGE_OPTIONS, Folder
from beaconry.storage.scratch import get_sort_split_settings


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input from the ``<name>.parquet`` file or directory, falling back to its raw download in ``data_dir``."""
    folder = Folder(spark, data_dir)
    if name in DOWNLOADS and not folder.has(f"{name}.parquet"):
        file_name, reader = DOWNLOADS[name]
        return reader(spark, folder / file_name)
    return spark.read.schema(SCHEMAS[name]).parquet(
        folder / f"{name}.parquet", recursiveFileLookup=True
    )


def read_input_stream(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int | None = 1 << 40
) -> DataFrame:
    """Stream an input's existing and newly arriving Parquet files, oldest first.

    A micro-batch is partitioned before any job receives it, so the source uses splits that are small enough to sort.
    """
    options = {"recursiveFileLookup": True, **UNLIMITED_FILE_AGE_OPTIONS}
    if bytes_per_batch:
        options["maxBytesPerTrigger"] = bytes_per_batch
    # The file stream source rejects a path to a single file but accepts a glob pattern that matches it.
    path = Folder(spark, data_dir) / f"{name}[.]parquet"
    return load_stream_with_settings(
        spark,
        get_sort_split_settings(spark),
        lambda reader: reader.load(path, "parquet", SCHEMAS[name], **options),
    )
