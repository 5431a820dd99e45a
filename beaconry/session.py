"""Spark session helpers for standalone jobs and for sources that need their own configuration."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Long-running streams would otherwise accumulate checkpoints from completed micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh generates far more classes than the default cache size of 100, and the next refresh reuses them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Listing a few months of daily partitions does not justify a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Scheduled runs process little data but should still use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Detailed plan descriptions and call-site tracking add noticeable overhead to these small runs.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("beaconry").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def load_stream_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    load_stream: Callable[[DataStreamReader], DataFrame],
) -> DataFrame:
    """Load a file stream into ``spark``, overriding the session's settings for file listing and split planning.

    Spark rereads these settings for each micro-batch from the session that loaded the stream, so the overrides
    require a separate session.
    """
    source_session = spark.newSession()
    view_name = f"stream_{uuid4().hex}"
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - source_session.conf.getAll.items():
        source_session.conf.set(key, value)
    load_stream(source_session.readStream).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
