"""Queries for take-offs, landings and flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beaconry.analytics import flights, takeoffs, tracks
from beaconry.functions.time import UNBOUNDED_SPAN, Span
from beaconry.plans import catalog, jobs
from beaconry.queries.sandbox import create_sandbox_warehouse, read_sandbox_table


def events_takeoff(
    spark: SparkSession, data_dir: str, span: Span = UNBOUNDED_SPAN
) -> DataFrame:
    """Return take-offs and landings, scored by the number of supporting beacons."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    events_table = warehouse.stored(catalog.TAKEOFF_EVENTS)
    jobs.update_takeoff_events(warehouse.read(catalog.POSITIONS), events_table, span)
    return events_table.read()


def events_takeoff_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event table produced by scheduled detection, which processes ten-minute arrival windows."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    table = catalog.TAKEOFF_EVENTS
    events_df = takeoffs.detect_as_scheduled(warehouse.read(catalog.POSITIONS))
    warehouse.stored(table).upsert(events_df, table.keys, table.on_conflict)
    return warehouse.read(table)


def takeoffs_at_airports(
    spark: SparkSession, data_dir: str, span: Span = UNBOUNDED_SPAN
) -> DataFrame:
    """Return the take-offs and landings that occurred at an airport, joined to that airport."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    jobs.update_movements(warehouse, span)
    return warehouse.read(catalog.MOVEMENTS)


def flight_logbook(
    spark: SparkSession, data_dir: str, span: Span = UNBOUNDED_SPAN
) -> DataFrame:
    """Run the full logbook job on raw beacons and return the flights."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    jobs.update_logbook(warehouse, span)
    return warehouse.read(catalog.LOGBOOK)


def flight_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration, radio coverage, top speed, altitude and height of each completed flight."""
    return flights.compute_flight_statistics(
        *create_sandbox_warehouse(spark, data_dir).prepare(
            catalog.LOGBOOK, catalog.POSITIONS, catalog.TERRAIN
        )
    )


def airport_traffic_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic per airport."""
    return flights.compute_airport_traffic(
        read_sandbox_table(spark, data_dir, catalog.MOVEMENTS)
    )


def unlisted_airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations with repeated take-offs and landings but no listed airport."""
    return flights.find_unlisted_airfields(
        *create_sandbox_warehouse(spark, data_dir).prepare(
            catalog.TAKEOFF_EVENTS, catalog.MOVEMENTS
        )
    )


def aircraft_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return proximity events between two moving aircraft, such as tows, shared thermals and near misses."""
    return tracks.detect_encounters(
        read_sandbox_table(spark, data_dir, catalog.POSITIONS)
    )
