"""Queries for ground stations and their rankings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from beaconry.functions.time import UNBOUNDED_SPAN, Span
from beaconry.plans import catalog, jobs
from beaconry.queries.sandbox import (
    DEFAULT_AS_OF,
    create_sandbox_warehouse,
    stored,
    read_sandbox_table,
)


def receivers_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest location and software of every known station."""
    return stored(spark, data_dir, catalog.RECEIVERS)


def receiver_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's country and nearest airport."""
    return read_sandbox_table(spark, data_dir, catalog.RECEIVER_SITES)


def receiver_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's equipment and contacts."""
    return read_sandbox_table(spark, data_dir, catalog.RECEIVER_EQUIPMENT)


def receiver_health(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each station's health indicators for the past week."""
    return read_sandbox_table(spark, data_dir, catalog.RECEIVER_HEALTH, as_of)


def receivers_joined(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the full receiver job and return one overview row per station."""
    warehouse = create_sandbox_warehouse(spark, data_dir, as_of)
    jobs.update_receivers(warehouse)
    return warehouse.read(catalog.RECEIVERS_JOINED)


def rankings_1d(
    spark: SparkSession, data_dir: str, span: Span = UNBOUNDED_SPAN
) -> DataFrame:
    """Return each station's daily score: maximum reception distance, uptime ratio and ranking eligibility."""
    return stored(spark, data_dir, catalog.DAILY_SCORES, span)


def receiver_ranking(
    spark: SparkSession, data_dir: str, span: Span = UNBOUNDED_SPAN
) -> DataFrame:
    """Run the full ranking job on raw beacons and return the daily global and national rankings."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    jobs.update_ranking(warehouse, span)
    return warehouse.read(catalog.LEAGUE_TABLE)
