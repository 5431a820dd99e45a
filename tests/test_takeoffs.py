"""Tests for takeoff detection and the logbook, using synthetic tracks."""

from __future__ import annotations

import pytest

from beaconry.analytics import flights, takeoffs
from beaconry.functions.time import Span
from beaconry.plans import catalog, jobs
from beaconry.plans.warehouse import Warehouse
from tests.support import (
    at,
    beacon,
    create_input_df,
    table,
    to_sorted_tuples,
    write_inputs,
)

AIRPORTS_SCHEMA = "line_no bigint, name string, iso2 string, tzid string, lon double, lat double, altitude double"


def track(
    name: str, speeds: list, start: float = 0, pause: float = 10, **fields
) -> list[dict]:
    return [
        beacon(at(start + n * pause), src_call=name, speed=speed) | fields
        for n, speed in enumerate(speeds)
    ]


@pytest.fixture
def launched(spark, tmp_path) -> Warehouse:
    """Return a warehouse with an empty store and input beacons for a single takeoff at second 62."""
    speeds = {0: 0, 20: 0, 40: 0, 60: 12, 62: 45, 64: 56, 65: 56, 67: 58, 68: 54}
    data_dir = write_inputs(
        tmp_path / "in",
        positions=[beacon(at(s), speed=speed) for s, speed in speeds.items()],
    )
    return Warehouse(spark, data_dir, tmp_path / "store")


def test_confidence_increases_with_window_and_never_decreases(launched):
    positions_df = launched.read(catalog.POSITIONS)
    events_table = launched.stored(catalog.TAKEOFF_EVENTS)
    steps = [
        (0, 21, None, 0),
        (0, 61, None, 0),
        (60, 63, 0, 1),
        (40, 63, 2, 1),
        (40, 65, 4, 1),
        (40, 66, 6, 1),
    ]
    for start, end, event, rows_written in [*steps, (-600, 600, 6, 0), (60, 600, 6, 0)]:
        assert (
            jobs.update_takeoff_events(
                positions_df, events_table, Span(at(start), at(end))
            )
            == rows_written
        )
        assert to_sorted_tuples(events_table.read(), "receiver_ts", "event") == (
            [] if event is None else [(at(62), event)]
        )


def test_refresh_classifies_event_using_beacons_outside_its_span(launched):
    assert catalog.TAKEOFF_EVENTS.refresh(launched, Span(at(60), at(63))) == 1
    assert to_sorted_tuples(
        launched.stored(catalog.TAKEOFF_EVENTS).read(), "receiver_ts", "event"
    ) == [(at(62), 6)]


def test_takeoff_and_landing_detection_rules(spark):
    burst_fields = {"ts": at(300)}
    tracks = [
        *track("flood down", [45, 40, 10, 5, 0], **burst_fields),
        *reversed(track("flood up", [5, 5, 50, 50, 50], **burst_fields)),
        *track("slow circle", [35, 25, 25, 35, 35, 35], **burst_fields),
        *track("no fallback", [35, 0, 35, 35, 35]),
        *track("gap", [0, 50], pause=30),
        *track("jump", [0]),
        *track("jump", [50], start=10, location={"lon": 10.0, "lat": 48.005}),
        *track("null speed", [None, 0, 50]),
        *track("no type", [0, 50], aircraft_type=0),
        *track("heard twice", [0, 50]) * 2,
        *track("cleanest", [0, 50]),
        *track("cleanest", [0], start=10, error=3),
        *track("over the hour", [0, 0, 50, 50, 50], start=3542, pause=29),
    ]
    assert sorted(
        to_sorted_tuples(
            takeoffs.detect(create_input_df(spark, "positions", tracks)),
            "src_call",
            "receiver_ts",
            "event",
        )
    ) == [
        ("cleanest", at(10), 0),
        ("flood down", at(20), 7),
        ("flood up", at(20), 6),
        ("heard twice", at(10), 4),
        ("no fallback", at(10), 1),
        ("over the hour", at(3600), 6),
        ("slow circle", at(30), 6),
    ]


def test_only_nearest_airport_is_considered(spark):
    airports = [
        (1, "Hilltop", "ZZ", None, 10.001, 48.0, 900.0),
        (2, "Valley", "ZZ", None, 10.01, 48.0, 300.0),
    ]
    takeoff_tracks = [
        *track("low", [0, 50]),
        *track("high", [0, 50], altitude=3000),
        *track("unknown", [0, 50], altitude=None),
    ]
    events_df = takeoffs.detect(create_input_df(spark, "positions", takeoff_tracks))
    assert to_sorted_tuples(
        takeoffs.at_airports(events_df, table(spark, AIRPORTS_SCHEMA, airports)),
        "src_call",
        "airport_name",
    ) == [("high", "Hilltop")]


def test_logbook_states(spark):
    times = [
        at(0),
        at(59),
        at(1, days=2, minutes=1),
        at(days=3),
        at(days=4),
        at(days=5),
    ]
    rows = [
        ("a", ts, event, "Field", "ZZ") for ts, event in zip(times, [1, 6, 7, 3, 0, 2])
    ]
    schema = "src_call string, receiver_ts timestamp, event smallint, airport_name string, airport_iso2 string"
    assert to_sorted_tuples(
        flights.logbook(table(spark, schema, rows)),
        "event_ts",
        "check_state",
        "str_date",
        "str_duration",
    ) == [
        (times[1], "OK", "2025-05-05", "00:01"),
        (times[2], "ERROR: NO TAKEOFF FOUND", "2025-05-08", None),
        (times[4], "ERROR: NO LANDING FOUND", "2025-05-09", None),
        (times[5], "WARNING: NOT LANDED YET", "2025-05-10", None),
    ]


def test_logbook_job_handles_landing_that_arrives_days_late(spark, tmp_path):
    airport = {
        "line_no": 1,
        "file_name": "f",
        "name": "Field",
        "lat": "4800.000N",
        "lon": "01000.000E",
        "elev": "300m",
    }
    flight = [*track("a", [0, 50]), *track("a", [50, 0], start=600, ts=at(days=3))]
    warehouse = Warehouse(
        spark,
        write_inputs(tmp_path / "in", positions=flight, openaip_import=[airport]),
        tmp_path / "store",
    )
    for span, state in [
        (Span(end=at(days=2)), "WARNING: NOT LANDED YET"),
        (Span(at(days=2)), "OK"),
    ]:
        assert jobs.update_logbook(warehouse, span)["takeoffs"] == 1
        assert to_sorted_tuples(
            warehouse.read(catalog.LOGBOOK), "takeoff_airport", "check_state"
        ) == [("Field", state)]
