"""Unfiltered dashboard tables. See :mod:`beaconry.plans.dashboards` for the filterable versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from beaconry.operators.relational import union_all
from beaconry.plans import catalog, dashboards, jobs
from beaconry.queries.sandbox import DEFAULT_AS_OF, create_sandbox_warehouse


def report_airport_fleet(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List aircraft by the airport nearest to their last known position."""
    return dashboards.airport_fleet(create_sandbox_warehouse(spark, data_dir, as_of))


def report_ddb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between devices and their device database entries."""
    return dashboards.ddb_consistency(create_sandbox_warehouse(spark, data_dir))


def report_registration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allowed aircraft types for each public registration."""
    return dashboards.registration_matrix(create_sandbox_warehouse(spark, data_dir))


def report_visibility(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the stealth setting and firmware status of publicly visible aircraft."""
    return dashboards.visibility(create_sandbox_warehouse(spark, data_dir, as_of))


def report_registry_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sender's entries across registries."""
    return dashboards.registry_entries(create_sandbox_warehouse(spark, data_dir))


def report_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the dashboard filters."""
    return dashboards.selectors(create_sandbox_warehouse(spark, data_dir))


def report_receiver_overview(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return short-term health indicators for all receivers."""
    return dashboards.receiver_overview(
        create_sandbox_warehouse(spark, data_dir, as_of)
    )


def report_country_receivers(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List each country's receivers in order, with the country flag and their short-term health indicators."""
    return dashboards.country_receivers(
        create_sandbox_warehouse(spark, data_dir, as_of)
    )


def report_nearest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code, country, location, altitude and type of the airport nearest to each sender and receiver."""
    return dashboards.nearest_airports(create_sandbox_warehouse(spark, data_dir))


def report_signal_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return noise and signal readings for each receiver heartbeat."""
    return dashboards.signal_readings(create_sandbox_warehouse(spark, data_dir))


def report_receiver_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all server changes and reboots detected in the raw heartbeats."""
    return dashboards.receiver_annotations(create_sandbox_warehouse(spark, data_dir))


def report_latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest temperature and signal readings for each receiver."""
    return dashboards.latest_gauges(create_sandbox_warehouse(spark, data_dir))


def report_quality_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measured and self-reported signal quality per receiver and day."""
    return dashboards.quality_series(create_sandbox_warehouse(spark, data_dir))


def report_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's positions in chronological order."""
    return dashboards.tracks(create_sandbox_warehouse(spark, data_dir))


def report_ordered_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Return the row number, page number and sort key of each row in the five sorted listings."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    jobs.publish_listings(warehouse)
    paginated_df = union_all(
        warehouse.read(listing).selectExpr(
            f"'{title}' AS listing",
            "seq",
            f"(seq - 1) DIV {page_size} + 1 AS page",
            *(
                f"{column} AS name" if column in ("src_call", "receiver") else column
                for column in listing.order
            ),
        )
        for title, listing in catalog.LISTINGS.items()
    )
    return paginated_df.select(
        "listing", "seq", "page", "name", "iso2", "ts", "original_address"
    )
