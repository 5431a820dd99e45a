"""Tests for scores, classifications and status checks against hand-computed values."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from beaconry.functions.time import DAY, HOUR, MINUTE, SECOND
from beaconry.plans import dashboards
from beaconry.queries import loads, receivers, reception, senders
from beaconry.queries.sandbox import DEFAULT_AS_OF, create_sandbox_warehouse
from tests.support import (
    at,
    beacon,
    heartbeat,
    station_beacon,
    to_sorted_tuples,
    write_inputs,
)


def country(gid: int, code: str, west: float) -> dict:
    corners = [(west, 47), (west + 2, 47), (west + 2, 49), (west, 49), (west, 47)]
    return {
        "gid": gid,
        "layer": "country",
        "code": code,
        "geom": [[[{"lon": x, "lat": y} for x, y in corners]]],
    }


def index_by_key(df, key: str, *columns: str) -> dict:
    return {
        row[0]: row[1:] if len(columns) > 1 else row[1]
        for row in to_sorted_tuples(df, key, *columns)
    }


def test_receiver_ranking_across_more_than_31_days(spark, data_dir):
    """Alpha and Bravo have a 31 km range every day, but Bravo moves on day 1. Carol reaches 155 km on day 0 only."""
    days = [at(days=day - 33) for day in range(33)]
    stations = [(day, "Alpha", 10.0, 31_000.0) for day in days] + [
        (days[0], "Carol", 20.0, 155_000.0)
    ]
    stations += [
        (day, "Bravo", 10.5 if day > days[0] else 10.0, 31_000.0) for day in days
    ]
    write_inputs(
        data_dir,
        positions=[
            *(
                beacon(day, receiver=name, distance=distance)
                for day, name, _, distance in stations
            ),
            *(station_beacon(day, name, lon=lon) for day, name, lon, _ in stations),
        ],
        statuses=[heartbeat(day, src_call=name) for day, name, _, _ in stations],
        boundaries=[country(1, "AA", 9), country(2, "BB", 19)],
    )

    columns = ("ts", "ranking_global", "receiver", "ranking_country", "points")
    ranking = to_sorted_tuples(receivers.receiver_ranking(spark, data_dir), *columns)
    ranking_by_day = {
        n: [row[1:] for row in ranking if row[0].date() == day.date()]
        for n, day in enumerate(days)
    }
    assert ranking_by_day[0] == [
        (1, "Carol", 1, 155_000),
        (2, "Alpha", 1, 31_000),
        (3, "Bravo", 2, 31_000),
    ]
    assert ranking_by_day[1] == [
        (1, "Carol", 1, 77_500),
        (2, "Alpha", 1, 31_000),
        (3, "Bravo", 2, 15_500),
    ]
    assert ranking_by_day[30] == [
        (1, "Alpha", 1, 31_000),
        (2, "Bravo", 2, 30_000),
        (3, "Carol", 1, 5_000),
    ]
    assert ranking_by_day[31] == [(1, "Alpha", 1, 31_000), (2, "Bravo", 2, 30_000)]
    assert ranking_by_day[32] == [(1, "Alpha", 1, 31_000), (2, "Bravo", 2, 31_000)]

    dashboard_df = dashboards.country_receivers(
        create_sandbox_warehouse(spark, data_dir), ["AA", "CC"], ["Bravo", "Carol"]
    )
    assert to_sorted_tuples(dashboard_df, "src_call", "flag", "seq") == [
        ("Bravo", "🇦🇦", 1)
    ]


def test_sender_and_receiver_relative_quality_scores(spark, data_dir):
    receptions = [
        ("a", "X", 10),
        ("b", "X", 20),
        ("c", "X", 50),
        ("a", "Y", 30),
        ("b", "Y", 20),
        ("a", "Z", 40),
    ]
    write_inputs(
        data_dir,
        positions=[
            beacon(at(0), src_call=s, receiver=r, normalized_quality=q)
            for s, r, q in receptions
        ],
    )
    metrics = ("relative_quality", "buckets_1d", "reports_below_10", "reports_total")
    # X ranges from 10 to 50 and Y from 20 to 30. Z has no spread, so it is excluded.
    assert index_by_key(
        reception.sender_relative_qualities(spark, data_dir), "src_call", *metrics
    ) == {
        "a": ((0 + 1) / 2, 5, 1, 2),
        "b": ((0.25 + 0) / 2, 5, 1, 2),
        "c": (1, 3, 0, 1),
    }
    # The deciles of sender a are 10, 30 and 40, three times each. Every decile is 20 for b and 50 for c.
    assert index_by_key(
        reception.receiver_relative_qualities(spark, data_dir), "receiver", *metrics
    ) == {
        "X": (pytest.approx((0.4 + 1 + 1) / 3), 6, 0, 3),
        "Y": (pytest.approx((0.7 + 1) / 2), 5, 0, 2),
        "Z": (1, 3, 0, 1),
    }


def make_device_row(
    address: int, registration: str | None = "D-1234", **fields
) -> dict:
    entry = {
        "device_type": "F",
        "registration": registration,
        "tracked": "Y",
        "identified": "Y",
        "aircraft_type": "1",
    }
    return {"line_no": address, "device_id": f"{address:06X}"} | entry | fields


def test_all_privacy_classes(spark, data_dir):
    cases = [
        ("FLARM:STEALTH", {"is_stealth": True, "is_notrack": True}, {}),
        ("FLARM:NOTRACK", {"is_notrack": True}, None),
        ("DDB:UNKNOWN", {}, None),
        ("DDB:NOIDENT", {}, {"identified": "N", "tracked": "N"}),
        ("DDB:NOTRACK", {}, {"tracked": "N", "registration": "X-1"}),
        ("REG:NOIDENT", {}, {"registration": "F-x123"}),
        ("REG:NOIDENT", {}, {"registration": "X-1"}),
        ("REG:NOIDENT", {}, {"registration": None, "aircraft_type": "4"}),
        ("OK", {}, {"registration": None, "aircraft_type": "5"}),
        ("OK", {}, {"registration": "D-X1234"}),
    ]
    write_inputs(
        data_dir,
        positions=[
            beacon(at(0), src_call=str(n), address=n, **fields)
            for n, (_, fields, _) in enumerate(cases)
        ],
        ddb_import=[
            make_device_row(n, **entry)
            for n, (_, _, entry) in enumerate(cases)
            if entry is not None
        ],
    )
    assert index_by_key(
        senders.sender_identity(spark, data_dir), "src_call", "privacy"
    ) == {str(n): privacy for n, (privacy, _, _) in enumerate(cases)}


def test_all_sender_checks(spark, data_dir):
    def make_registration_rule(pattern: str, allowed_type: int) -> tuple:
        types = [str(n) if n == allowed_type else None for n in range(16)]
        return "iso2_registration_regex.csv", ["DE", pattern, "", *types]

    # The run date is 11 May, so these firmware versions expire in 91 days, 90 days and 1 day.
    expiry_dates = {"7.0": "2025-08-10", "7.1": "2025-08-09", "7.2": "2025-05-12"}
    lookups = [
        ("flarm_expiry.csv", [version, "2024-01-01", day])
        for version, day in expiry_dates.items()
    ]
    lookups += [
        make_registration_rule("D-[0-9]{4}", 1),
        make_registration_rule("D-[A-Z]{4}", 0),
    ]
    beacon_fields = [
        {"software_version": 7.0},
        {"software_version": 7.1, "aircraft_type": 8, "address_type": 1},
        {"software_version": 7.2},
        {"software_version": 9.9, "aircraft_type": None, "address_type": None},
        {},
    ]
    duplicate_address_beacons = [
        beacon(
            at(device_id, days=-day),
            src_call="2",
            address=2,
            original_address=device_id,
            software_version=7.2,
        )
        for device_id in (1, 2)
        for day in range(3)
    ]
    write_inputs(
        data_dir,
        positions=[
            beacon(at(0), src_call=str(n), address=n, **fields)
            for n, fields in enumerate(beacon_fields)
        ]
        + duplicate_address_beacons,
        ddb_import=[
            make_device_row(0),
            make_device_row(1, "D-5678"),
            make_device_row(2, "D-KABC"),
            make_device_row(3, None),
            make_device_row(9, "D-5678"),
        ],
        opensky_import=[
            {"line_no": n, "icao24": str(n), "registration": "D-1234"}
            for n in (0, 1, 3)
        ],
        resource_rows=[
            {"row_no": n, "file_name": name, "cells": cells}
            for n, (name, cells) in enumerate(lookups)
        ],
    )
    checks = (
        senders.sender_checks(spark, data_dir).orderBy("src_call").toArrow().to_pydict()
    )
    expected = {
        "check_ddb_type": ["OK", "ERROR", "OK", "", ""],
        "check_registration_type": ["OK", "ERROR", "GENERIC", "", ""],
        "check_address_type": ["OK", "ERROR", "OK", "", "UNKNOWN"],
        "check_duplicate": ["OK", "OK", "ERROR", "OK", "OK"],
        "check_software": ["OK", "OK", "OK", "ERROR", ""],
        "check_expiry": ["OK", "WARNING", "ERROR", "", ""],
        "check_registration_unique": ["OK", "ERROR", "OK", "ERROR", "ERROR"],
        "check_opensky": ["OK", "ERROR", "", "WARNING", ""],
    }
    assert {name: checks[name] for name in expected} == expected


def test_all_receiver_health_thresholds(spark, data_dir):
    """Each receiver has readings just inside or just outside a threshold."""
    readings = {
        "A": (HOUR - SECOND, 3 * DAY - SECOND, 25_000.0, 69.9, -9.9),
        "B": (HOUR, 3 * DAY, 24_999.0, 70.0, 10.0),
        "C": (DAY, 6 * DAY, 10_000.0, 79.9, -19.9),
        "D": (DAY, HOUR, 9_999.0, 80.0, -20.0),
        "E": (7 * DAY, 7 * DAY, 99_000.0, 99.0, 99.0),
    }
    positions, statuses = [], []
    for name, (
        heartbeat_age,
        reception_age,
        distance,
        cpu_temp,
        rf_corr,
    ) in readings.items():
        heartbeat_ts = DEFAULT_AS_OF - heartbeat_age
        reception_ts = DEFAULT_AS_OF - reception_age
        positions += [
            station_beacon(heartbeat_ts, name),
            beacon(reception_ts, receiver=name, distance=distance),
        ]
        statuses += [
            heartbeat(
                heartbeat_ts,
                src_call=name,
                cpu_temperature=cpu_temp,
                rf_correction_automatic=rf_corr,
            )
        ]
    health_df = receivers.receiver_health(
        spark, write_inputs(data_dir, positions=positions, statuses=statuses)
    )
    assert index_by_key(
        health_df,
        "src_call",
        "online",
        "sighted",
        "range_check",
        "cpu_temp_check",
        "rf_corr_check",
    ) == {
        "A": ("ONLINE", "GOOD", "GOOD", "OK", "OK"),
        "B": ("OFFLINE", "WARNING", "WARNING", "WARNING", "WARNING"),
        "C": ("OFFLINE", "WARNING", "WARNING", "WARNING", "WARNING"),
        "D": ("OFFLINE", "GOOD", "BLIND", "ERROR", "ERROR"),
        "E": ("OFFLINE", "BLIND", "", "", ""),
    }


def test_outage_requires_gap_of_at_least_one_hour(spark, data_dir):
    def ago(offset: timedelta):
        return DEFAULT_AS_OF - offset

    statuses = [heartbeat(ago(offset)) for offset in (3 * DAY, 3 * HOUR - SECOND, HOUR)]
    positions = [beacon(ago(offset)) for offset in (3 * DAY, DAY, DAY, 150 * MINUTE)]
    positions.append(station_beacon(ago(2 * HOUR)))
    outages_df = reception.receiver_outages(
        spark, write_inputs(data_dir, positions=positions, statuses=statuses)
    )
    assert to_sorted_tuples(
        outages_df, "ts_start", "duration_s", "is_open", "receptions"
    ) == [
        (ago(3 * DAY), 69 * 3600 + 1, False, 2),
        (ago(2 * HOUR), 3600, False, 0),
        (ago(HOUR), 3600, True, 0),
    ]


def test_json_record_must_be_single_complete_object(spark, data_dir):
    records = [
        '{"id":"AB12","name":"D-1234"},"until":null',
        '{"id":"AB13"}]',
        '{"id":"AB14","user":{"id":1,"id":2,"name":"Kim"},"aircraft":7}',
        json.dumps({"id": "AB15", "user": {"name": None}}),
    ]
    write_inputs(
        data_dir,
        weglide_import=[{"line_no": n, "raw": raw} for n, raw in enumerate(records)],
    )
    assert index_by_key(loads.load_weglide(spark, data_dir), "address", "pilot") == {
        0xAB14: "Kim",
        0xAB15: None,
    }
