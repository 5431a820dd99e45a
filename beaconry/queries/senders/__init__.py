"""Queries for senders and their physical devices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from beaconry.analytics import devices, models, senders, tracks
from beaconry.plans import catalog, jobs
from beaconry.queries.sandbox import (
    DEFAULT_AS_OF,
    create_sandbox_warehouse,
    stored,
    read_sandbox_table,
)


def senders_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's last known position and configuration, along with its totals."""
    return stored(spark, data_dir, catalog.SENDERS)


def duplicate_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices that share a sender name, each with the airport nearest to its last known position."""
    return stored(spark, data_dir, catalog.DUPLICATES)


def ddb_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each registered device against registration patterns, address blocks and its type."""
    return stored(spark, data_dir, catalog.DEVICE_OVERVIEW)


def device_address_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national address block of each registered device, including the block's bounds."""
    return read_sandbox_table(spark, data_dir, catalog.DEVICE_BLOCKS)


def sender_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, country, hardware and privacy class of each sender."""
    return read_sandbox_table(spark, data_dir, catalog.SENDER_IDENTITIES).selectExpr(
        "src_call",
        "registration",
        "cn",
        "model",
        "iso2",
        "flag",
        "hardware_manufacturer",
        "hardware_model",
        "privacy",
    )


def sender_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the configuration check results for each sender."""
    return read_sandbox_table(spark, data_dir, catalog.SENDER_CHECKS, as_of).selectExpr(
        "src_call", "expiry_date", *senders.CHECK_COLUMNS
    )


def senders_joined(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the sender job end to end and return one overview row per sender."""
    warehouse = create_sandbox_warehouse(spark, data_dir, as_of)
    jobs.update_senders(warehouse)
    return warehouse.read(catalog.SENDERS_JOINED)


def aircraft_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses that are linked by a shared registration in the registries."""
    return devices.resolve_aircraft_identities(
        read_sandbox_table(spark, data_dir, catalog.COMBINED_REGISTRY)
    )


def aircraft_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's configured aircraft type and the type predicted from its flight characteristics."""
    return models.aircraft_types(read_sandbox_table(spark, data_dir, catalog.POSITIONS))


def concurrent_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the minimum number of devices per sender name from concurrent tracks in different locations."""
    return tracks.find_concurrent_senders(
        read_sandbox_table(spark, data_dir, catalog.POSITIONS)
    )
