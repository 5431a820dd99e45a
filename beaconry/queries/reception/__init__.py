"""Reception queries: range, signal quality, cross-receiver confirmations and latency."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from beaconry.analytics import confirmations, coverage, models
from beaconry.functions.time import UNBOUNDED_SPAN, Span
from beaconry.plans import catalog
from beaconry.queries.sandbox import (
    DEFAULT_AS_OF,
    create_sandbox_warehouse,
    stored,
    read_sandbox_table,
)

DEFAULT_TRAIN_UNTIL = datetime(2025, 5, 1, tzinfo=UTC)


def records_1d(
    spark: SparkSession, data_dir: str, span: Span = UNBOUNDED_SPAN
) -> DataFrame:
    """Return the farthest plausible reception per day, aircraft and receiver."""
    return stored(spark, data_dir, catalog.RECORDS, span)


def confirmations_1d(
    spark: SparkSession, data_dir: str, span: Span = UNBOUNDED_SPAN
) -> DataFrame:
    """Count how often per day each pair of receivers reported the same beacon at the same position."""
    return stored(spark, data_dir, catalog.CONFIRMATIONS, span)


def receiver_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily groups of receivers that confirm each other's receptions."""
    return confirmations.find_receiver_groups(
        read_sandbox_table(spark, data_dir, catalog.CONFIRMATIONS)
    )


def sender_relative_qualities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's daily signal quality relative to other aircraft seen by the same receivers."""
    return stored(spark, data_dir, catalog.SENDER_QUALITIES)


def receiver_relative_qualities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receiver's daily signal quality relative to other receivers that saw the same aircraft."""
    return stored(spark, data_dir, catalog.RECEIVER_QUALITIES)


def approx_senders_heard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft counts per receiver over 1, 7 and 31 days from stored daily sketches."""
    return coverage.estimate_distinct_senders(
        stored(spark, data_dir, catalog.SENDER_SKETCHES)
    )


def polar_diagrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build twelve-sector range diagrams for all receivers and aircraft."""
    return coverage.build_polar_diagrams(
        *create_sandbox_warehouse(spark, data_dir).prepare(
            catalog.RADIAL_15M, catalog.RELATIVE_BEARING_15M
        )
    )


def data_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of late-arriving beacons per receiver."""
    return coverage.detect_data_bursts(
        read_sandbox_table(spark, data_dir, catalog.POSITIONS)
    )


def reception_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported and recomputed distance for each reception."""
    return coverage.compute_reception_distances(
        read_sandbox_table(spark, data_dir, catalog.POSITIONS)
    )


def plausibility_model(
    spark: SparkSession, data_dir: str, train_until: datetime = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Score receptions for implausibility with a model trained on the feed's own flags before ``train_until``."""
    return models.score_suspect_receptions(
        read_sandbox_table(spark, data_dir, catalog.POSITIONS), train_until
    )


def coverage_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the network coverage map, including lowest altitudes and areas that depend on a single receiver."""
    return coverage.build_coverage_map(
        read_sandbox_table(spark, data_dir, catalog.POSITIONS)
    )


def receiver_outages(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Detect receiver outages of at least an hour and count the beacons still relayed during each."""
    return coverage.detect_outages(
        *create_sandbox_warehouse(spark, data_dir).prepare(
            catalog.POSITIONS, catalog.STATUSES
        ),
        as_of,
    )
