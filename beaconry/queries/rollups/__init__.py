"""Time-bucketed rollups of the position and status feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from beaconry.functions.time import Span
from beaconry.plans import catalog
from beaconry.queries.sandbox import DEFAULT_AS_OF, create_sandbox_warehouse, stored


def positions_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5-minute position aggregates per receiver and sender."""
    return stored(spark, data_dir, catalog.POSITIONS_5M)


def positions_sender_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily position aggregates per receiver and aircraft."""
    return stored(spark, data_dir, catalog.POSITIONS_SENDER_1D)


def positions_receiver_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates of each receiver's own beacons, including whether it moved."""
    return stored(spark, data_dir, catalog.POSITIONS_RECEIVER_1D)


def statistics_sender_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message count, receiver count, range and quality per aircraft and 15-minute bucket."""
    return stored(spark, data_dir, catalog.STATISTICS_SENDER_15M)


def statistics_receiver_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message count, aircraft count, range and quality per receiver and 15-minute bucket."""
    return stored(spark, data_dir, catalog.STATISTICS_RECEIVER_15M)


def statistics_dst_call_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts per protocol and receiver."""
    return stored(spark, data_dir, catalog.STATISTICS_DST_CALL_15M)


def radial_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum range and quality per bearing from sender to receiver."""
    return stored(spark, data_dir, catalog.RADIAL_15M)


def relative_bearing_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum range and quality per bearing relative to the aircraft's course."""
    return stored(spark, data_dir, catalog.RELATIVE_BEARING_15M)


def original_address_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each physical device per sender name and 15-minute bucket."""
    return stored(spark, data_dir, catalog.ORIGINAL_ADDRESS_15M)


def original_address_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each physical device per sender name and day."""
    return stored(spark, data_dir, catalog.ORIGINAL_ADDRESS_1D)


def receiver_setup_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported equipment and contact details per receiver and hour."""
    return stored(spark, data_dir, catalog.RECEIVER_SETUP_1H)


def statuses_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15-minute aggregates of receiver and aircraft heartbeats."""
    return stored(spark, data_dir, catalog.STATUSES_15M)


def statuses_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates of all heartbeats."""
    return stored(spark, data_dir, catalog.STATUSES_1D)


def statuses_sender_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates of aircraft status messages."""
    return stored(spark, data_dir, catalog.STATUSES_SENDER_1D)


def statuses_receiver_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates of receiver heartbeats."""
    return stored(spark, data_dir, catalog.STATUSES_RECEIVER_1D)


def online_receiver_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receiver's daily availability and mean delivery latency."""
    return stored(spark, data_dir, catalog.ONLINE_RECEIVER_1D)


def realtime_original_address_1d(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return real-time daily device states, reading closed days from storage and computing the rest at query time."""
    warehouse = create_sandbox_warehouse(spark, data_dir, as_of)
    rollup = catalog.ORIGINAL_ADDRESS_1D
    warehouse.refresh(rollup, span=Span(end=rollup.regular_span(warehouse.as_of).end))
    return rollup.current(warehouse)
