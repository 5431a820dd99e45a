"""Ingestion queries for beacons, uploaded files and the web access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from beaconry.plans import catalog
from beaconry.queries.sandbox import create_sandbox_warehouse, stored
from beaconry.sources.inputs import read_input_stream, read_input
from beaconry.storage.scratch import materialize


def access_log_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's timestamp and the country, airport, sender and station viewed."""
    return stored(spark, data_dir, catalog.LABELLED_LOG).drop("raw")
