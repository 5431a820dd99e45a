"""Batch jobs. Each is idempotent and safe to retry after a failure.

Jobs return the number of rows written to each keyed table that they update.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from beaconry.analytics import takeoffs
from beaconry.analytics.terrain import with_elevation
from beaconry.functions.time import UNBOUNDED_SPAN, DAY, Span, merge_spans
from beaconry.operators.raster import Raster
from beaconry.plans import catalog
from beaconry.plans.tables import Rollup, Table, Upserted
from beaconry.plans.warehouse import Job, Warehouse
from beaconry.sources.geography import with_timezones
from beaconry.storage.table import StoredTable

WriteResults = dict[str, Any]

STATIC_TABLES = (
    catalog.COUNTRIES,
    catalog.TIMEZONES,
    catalog.AIRPORTS,
    catalog.ADDRESS_BLOCKS,
    catalog.REGISTRATION_RULES,
    catalog.FIRMWARE_EXPIRY,
    catalog.HARDWARE_MODELS,
    catalog.CURATED_EQUIPMENT,
)
REGISTRY_TABLES = (
    catalog.DDB,
    catalog.OPENSKY,
    catalog.WEGLIDE,
    catalog.FLARMNET,
    catalog.COMBINED_REGISTRY,
)
CHANGE_LOGS = (
    catalog.STATION_STATUS_CHANGES,
    catalog.STATION_MOVES,
    catalog.SENDER_RECONFIGURATIONS,
)
SENDER_TABLES = (
    catalog.SENDERS,
    catalog.SENDER_CHECKS,
    catalog.SENDER_LOCATIONS,
    catalog.SENDERS_JOINED,
)
RECEIVER_TABLES = (
    catalog.RECEIVERS,
    catalog.NATIONALITIES,
    catalog.RECEIVER_SITES,
    catalog.RECEIVERS_JOINED,
)


def load_static_data(warehouse: Warehouse) -> WriteResults:
    """Load borders, airports with their time zones and the lookup files. Load the terrain only if it is missing."""
    return warehouse.refresh(*STATIC_TABLES, *warehouse.missing(catalog.TERRAIN))


def assign_timezones(warehouse: Warehouse) -> WriteResults:
    """Set the time zone of the stored airports, leaving their other columns unchanged."""
    airports, timezones = warehouse.prepare(catalog.AIRPORTS, catalog.TIMEZONES)
    warehouse.stored(catalog.AIRPORTS).replace(with_timezones(airports, timezones))
    return {catalog.AIRPORTS.name: None}


def reload_registries(warehouse: Warehouse) -> WriteResults:
    """Reload the four registries and their combined table, and the device audit if the store has one."""
    audits = [
        table
        for table in (catalog.DEVICE_AUDIT, catalog.DEVICE_OVERVIEW)
        if warehouse.stored(table).exists()
    ]
    return warehouse.refresh(*REGISTRY_TABLES, *audits)


def advance_change_logs(
    warehouse: Warehouse, interval: timedelta | None = DAY
) -> WriteResults:
    """Process the next interval for each of the three change logs."""
    return warehouse.run(
        {log: partial(log.advance, warehouse, interval) for log in CHANGE_LOGS}
    )


def update_ranking(warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> WriteResults:
    """Refresh the receiver ranking and its upstream tables for the days that overlap a span."""
    return warehouse.refresh(
        catalog.POSITIONS_5M,
        catalog.ONLINE_RECEIVER_1D,
        catalog.STATION_MOVES,
        catalog.RECORDS,
        catalog.DAILY_SCORES,
        catalog.RECEIVERS,
        catalog.NATIONALITIES,
        catalog.LEAGUE_TABLE,
        span=span.covering(DAY),
    )


def update_confirmations(
    warehouse: Warehouse, first_day: date, last_day: date | None = None
) -> WriteResults:
    """Count the confirmations of one day, or of all days up to and including ``last_day``."""
    days = Span(first_day.isoformat(), ((last_day or first_day) + DAY).isoformat())
    return warehouse.refresh(catalog.CONFIRMATIONS, span=days)


def update_takeoff_events(
    source: DataFrame, target: StoredTable, span: Span = UNBOUNDED_SPAN
) -> int:
    """Detect events in the positions that arrived within a span, and upsert them into ``target``."""
    events = takeoffs.detect(source.filter(span.condition("ts")))
    return target.upsert(
        events, catalog.TAKEOFF_EVENTS.keys, catalog.TAKEOFF_EVENTS.on_conflict
    )


def update_movements(warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> WriteResults:
    """Detect the take-offs and landings affected by rows that arrived within a span, and match them to airports.

    Each event is evaluated with all surrounding beacons, so runs over adjacent spans give the same result as one run.
    """
    return warehouse.run(_movement_jobs(warehouse, span))


def update_logbook(warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> WriteResults:
    """Update the movements from the beacons that arrived within a span, then refresh the logbook."""
    logbook_jobs = {catalog.LOGBOOK: partial(catalog.LOGBOOK.refresh, warehouse)}
    return warehouse.run(_movement_jobs(warehouse, span) | logbook_jobs)


def _movement_jobs(warehouse: Warehouse, arrival_span: Span) -> dict[Table, Job]:
    event_spans = catalog.TAKEOFF_EVENTS.affected(warehouse, [arrival_span]) or [
        arrival_span
    ]

    def refresh(table: Upserted) -> int:
        return sum(table.refresh(warehouse, span) for span in event_spans)

    jobs = {
        table: partial(refresh, table)
        for table in (catalog.TAKEOFF_EVENTS, catalog.MOVEMENTS)
    }
    # Airports are assigned time zones only if the time zone table is loaded.
    if warehouse.missing(catalog.TIMEZONES):
        for table in (catalog.TIMEZONES, catalog.AIRPORTS):
            jobs[table] = partial(table.refresh, warehouse, on_demand=True)
    return jobs


def update_senders(warehouse: Warehouse) -> WriteResults:
    """Refresh the senders' latest state and then their overview, as of the warehouse's time."""
    return warehouse.refresh(*SENDER_TABLES)


def update_receivers(warehouse: Warehouse) -> WriteResults:
    """Refresh the stations' latest state and change events and then their overview, as of the warehouse's time."""
    return warehouse.refresh(
        *RECEIVER_TABLES, catalog.STATION_STATUS_CHANGES, catalog.STATION_MOVES
    )


def publish_listings(warehouse: Warehouse) -> WriteResults:
    """Refresh the five overviews and store each in sort order for :meth:`Listing.page`."""
    listings = catalog.LISTINGS.values()
    return warehouse.refresh(*(listing.inputs[0] for listing in listings), *listings)


def refresh_rollups(warehouse: Warehouse, rollups: Sequence[Rollup]) -> WriteResults:
    """Run the scheduled refresh of each rollup's complete buckets, from its lookback to one bucket before the run."""
    spans = {rollup: rollup.regular_span(warehouse.as_of) for rollup in rollups}
    return warehouse.run(
        {
            rollup: partial(rollup.refresh, warehouse, span)
            for rollup, span in spans.items()
        }
    )


def backfill(
    warehouse: Warehouse, rollups: Sequence[Rollup], span: Span, step: timedelta = DAY
) -> WriteResults:
    """Recompute the rollups' buckets within a past span in chunks of ``step``, finer-grained rollups first."""

    def refresh_in_chunks(rollup: Rollup) -> None:
        for chunk in span.inside(rollup.width).steps(
            max(step // rollup.width, 1) * rollup.width
        ):
            rollup.refresh(warehouse, chunk)

    return warehouse.run(
        {rollup: partial(refresh_in_chunks, rollup) for rollup in rollups}
    )


def fill_elevations(
    warehouse: Warehouse, span: Span = UNBOUNDED_SPAN, step: timedelta | None = DAY
) -> WriteResults:
    """Backfill missing terrain elevations for the stored positions within a span, committing after each step.

    Updates rewrite whole hours, so ``step`` is rounded up to whole hours and each hour is written only once.
    """
    positions = warehouse.stored(catalog.POSITIONS)
    terrain = Raster(warehouse.read(catalog.TERRAIN))
    grain = positions.layout.grain
    data_spans = merge_spans(
        span.covering(grain) & period for period in positions.periods()
    )
    for chunk in (
        [span]
        if step is None
        else (
            chunk for part in data_spans for chunk in part.steps(step + -step % grain)
        )
    ):
        positions.update(chunk & span, partial(with_elevation, terrain=terrain))
    return {catalog.POSITIONS.name: None}
