"""Queries that load registries, lookup files and geographic data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beaconry.operators.relational import union_all
from beaconry.plans import catalog, jobs
from beaconry.queries.sandbox import create_sandbox_warehouse, stored


def load_ddb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the device database with typed columns and one row per address."""
    return stored(spark, data_dir, catalog.DDB)


def load_opensky(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the OpenSky aircraft database, with one row per address."""
    return stored(spark, data_dir, catalog.OPENSKY)


def load_weglide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and flatten the WeGlide devices, with one row per address."""
    return stored(spark, data_dir, catalog.WEGLIDE)


def load_flarmnet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and decode the FlarmNet owner registry, with one row per address."""
    return stored(spark, data_dir, catalog.FLARMNET)


def registry_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all four registries and return their combined lookup table."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    jobs.reload_registries(warehouse)
    return warehouse.read(catalog.COMBINED_REGISTRY)


def load_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load airports from all country files, with units converted to degrees and metres."""
    return stored(spark, data_dir, catalog.AIRPORTS).drop("tzid")


def airport_timezones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time zone of each airport."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    jobs.assign_timezones(warehouse)
    return warehouse.read(catalog.AIRPORTS).select(
        "line_no", "name", "lon", "lat", "tzid"
    )


def load_icao24bit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ICAO 24-bit address blocks allocated to each country."""
    return stored(spark, data_dir, catalog.ADDRESS_BLOCKS)


def load_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the national registration patterns and their allowed aircraft types."""
    return stored(spark, data_dir, catalog.REGISTRATION_RULES)


def load_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the firmware expiry, hardware model and station equipment tables, and return their union."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    tables = (
        catalog.FIRMWARE_EXPIRY,
        catalog.HARDWARE_MODELS,
        catalog.CURATED_EQUIPMENT,
    )
    warehouse.refresh(*tables)
    return union_all(
        warehouse.read(table).selectExpr(
            "row_no", f"'{table.name}' AS lookup", "* EXCEPT (row_no)"
        )
        for table in tables
    )


def load_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load country and time zone boundaries, and return their sizes and extents."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    tables = (catalog.COUNTRIES, catalog.TIMEZONES)
    warehouse.refresh(*tables)
    return union_all(map(warehouse.read, tables)).drop("geom")


def static_data_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all static data into an empty store, and return the row count of each table."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    jobs.load_static_data(warehouse)
    return warehouse.row_counts(*jobs.STATIC_TABLES, catalog.TERRAIN)
