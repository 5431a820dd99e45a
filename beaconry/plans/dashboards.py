"""Read-only warehouse queries for the dashboards.

Every filter is optional and accepts a single value or a list. By default, all rows are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from beaconry.analytics import reports
from beaconry.analytics.reports import Selection, only
from beaconry.functions.time import UNBOUNDED_SPAN, DAY, Span
from beaconry.plans import catalog
from beaconry.plans.tables import recent
from beaconry.plans.warehouse import Warehouse


def airport_fleet(
    warehouse: Warehouse, country: Selection = None, airport: Selection = None
) -> DataFrame:
    fleet = reports.build_airport_fleet_report(
        *warehouse.prepare(catalog.SENDER_DEVICES, catalog.SENDER_LOCATIONS)
    )
    return only(fleet, airport_iso2=country, airport_name=airport)


def ddb_consistency(warehouse: Warehouse, registration: Selection = None) -> DataFrame:
    return only(
        reports.check_ddb_consistency(*warehouse.prepare(catalog.SENDER_DEVICES)),
        registration=registration,
    )


def registration_matrix(
    warehouse: Warehouse, registration: Selection = None
) -> DataFrame:
    return only(
        reports.build_registration_matrix(*warehouse.prepare(catalog.SENDER_DEVICES)),
        registration=registration,
    )


def visibility(warehouse: Warehouse) -> DataFrame:
    return reports.build_visibility_report(
        *warehouse.prepare(catalog.SENDER_DEVICES), warehouse.as_of
    )


def registry_entries(warehouse: Warehouse, sender: Selection = None) -> DataFrame:
    return only(
        reports.compare_registry_entries(*warehouse.prepare(catalog.SENDER_IDENTITIES)),
        src_call=sender,
    )


def selectors(warehouse: Warehouse) -> DataFrame:
    sources = (
        catalog.SENDERS,
        catalog.SENDER_LOCATIONS,
        catalog.NATIONALITIES,
        catalog.DDB,
    )
    return reports.build_filter_options(*warehouse.prepare(*sources))


def receiver_overview(warehouse: Warehouse, station: Selection = None) -> DataFrame:
    sources = (
        catalog.RECEIVERS,
        recent(catalog.STATISTICS_RECEIVER_15M, reports.OVERVIEW_PERIOD),
    )
    return only(
        reports.build_receiver_overview(*warehouse.prepare(*sources), warehouse.as_of),
        src_call=station,
    )


def country_receivers(
    warehouse: Warehouse, country: Selection = None, station: Selection = None
) -> DataFrame:
    statistics = recent(catalog.STATISTICS_RECEIVER_15M, reports.OVERVIEW_PERIOD)
    station_countries, *sources = warehouse.prepare(
        catalog.NATIONALITIES, catalog.RECEIVERS, statistics
    )
    selected_stations = only(station_countries, iso2=country, src_call=station)
    return reports.list_stations_by_country(
        reports.build_receiver_overview(*sources, warehouse.as_of), selected_stations
    )


def nearest_airports(warehouse: Warehouse, name: Selection = None) -> DataFrame:
    senders, stations, airports = warehouse.prepare(
        catalog.SENDERS, catalog.STATIONS, catalog.AIRPORTS
    )
    return reports.find_nearest_airports(
        only(senders, src_call=name), only(stations, src_call=name), airports
    )


def receiver_annotations(
    warehouse: Warehouse, station: Selection = None, span: Span = UNBOUNDED_SPAN
) -> DataFrame:
    return reports.build_receiver_annotations(
        only(warehouse.read(catalog.STATUSES, span), src_call=station)
    )


def latest_gauges(
    warehouse: Warehouse, station: Selection = None, span: Span = UNBOUNDED_SPAN
) -> DataFrame:
    return reports.get_latest_readings(
        only(warehouse.read(catalog.STATUSES, span), src_call=station)
    )


def quality_series(
    warehouse: Warehouse, station: Selection = None, span: Span = UNBOUNDED_SPAN
) -> DataFrame:
    days = span.covering(DAY)
    sightings = warehouse.read(catalog.SIGHTINGS, days)
    statuses = warehouse.read(catalog.STATUSES, days)
    return only(reports.build_quality_series(sightings, statuses), receiver=station)


def signal_readings(
    warehouse: Warehouse, station: Selection = None, span: Span = UNBOUNDED_SPAN
) -> DataFrame:
    return reports.get_signal_readings(
        only(warehouse.read(catalog.STATUSES, span), src_call=station)
    )


def tracks(
    warehouse: Warehouse, sender: Selection = None, span: Span = UNBOUNDED_SPAN
) -> DataFrame:
    return reports.build_track_report(
        only(warehouse.read(catalog.POSITIONS, span), src_call=sender)
    )
