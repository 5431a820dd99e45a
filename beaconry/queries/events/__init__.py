"""Queries for changes in the metadata reported by stations and senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beaconry.plans import catalog
from beaconry.queries.sandbox import stored


def events_receiver_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station reboots and changes of server, software and platform."""
    return stored(spark, data_dir, catalog.STATION_STATUS_CHANGES)


def events_receiver_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's first reported position and every change of altitude or location."""
    return stored(spark, data_dir, catalog.STATION_MOVES)


def events_sender_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's version changes and confirmed configuration changes."""
    return stored(spark, data_dir, catalog.SENDER_RECONFIGURATIONS)
