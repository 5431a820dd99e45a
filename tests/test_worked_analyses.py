"""Tests for coverage, data bursts, airport traffic and receiver groups against hand-computed values."""

from __future__ import annotations

import pytest

from beaconry.queries import flights, reception, reports, senders
from tests.support import (
    AIRPORT_ROW,
    TILE,
    at,
    beacon,
    heartbeat,
    make_landing,
    station_beacon,
    make_takeoff,
    to_sorted_tuples,
    write_inputs,
)


def test_coverage_cell_deduplicates_beacons_across_receivers(spark, data_dir):
    receptions = [(0, "Alpha"), (0, "Alpha"), (0, "Bravo"), (1, "Bravo"), (2, "Alpha")]
    positions = [
        beacon(at(second), receiver=receiver, altitude=900 + second)
        for second, receiver in receptions
    ]
    positions += [
        beacon(at(3), lon=-0.01, src_call="Other"),
        beacon(at(4), plausibility=1, altitude=5),
    ]
    coverage_df = reception.coverage_map(
        spark, write_inputs(data_dir, positions=positions)
    )
    count_columns = ("messages", "beacons", "single_beacons", "receivers")
    assert to_sorted_tuples(
        coverage_df, "cell_x", "cell_y", *count_columns, "best_receiver", "altitude_min"
    ) == [
        (-1, 768, 1, 1, 1, 1, "Alpha", 1000),
        (160, 768, 5, 3, 2, 2, "Alpha", 900),
    ]


def test_polar_diagram_has_twelve_sectors_including_empty_ones(spark, data_dir):
    # Seen from the aircraft, the receiver lies on the reciprocal bearing. The aircraft's course is 90 degrees.
    positions = [
        beacon(at(n), bearing=bearing, distance=1000.0 * n)
        for n, bearing in enumerate([346, 14, 16], 1)
    ]
    diagrams_df = reception.polar_diagrams(
        spark, write_inputs(data_dir, positions=positions)
    )
    sectors = to_sorted_tuples(diagrams_df, "side", "sector", "messages", "distance")
    assert len(sectors) == 24
    assert [sector for sector in sectors if sector[2]] == [
        ("receiver", 180, 2, 2000.0),
        ("receiver", 210, 1, 3000.0),
        ("sender", 270, 2, 2000.0),
        ("sender", 300, 1, 3000.0),
    ]


def test_data_burst_requires_five_late_beacons_without_gap(spark, data_dir):
    def make_late_beacon(second: float, delay: int = 61) -> dict:
        return beacon(at(second), src_call=f"S{second % 2}") | {
            "receiver_ts": at(second - delay)
        }

    cross_hour_burst = [
        make_late_beacon(-4),
        make_late_beacon(-2, delay=600),
        make_late_beacon(0),
        make_late_beacon(1),
        make_late_beacon(3),
    ]
    below_threshold = [make_late_beacon(second) for second in (5.001, 6, 7, 8)] + [
        make_late_beacon(9, delay=60)
    ]
    bursts_df = reception.data_floods(
        spark, write_inputs(data_dir, positions=cross_hour_burst + below_threshold)
    )
    assert to_sorted_tuples(
        bursts_df, "ts_first", "ts_last", "messages", "senders", "delay_max_s"
    ) == [(at(-4), at(3), 5, 2, 600.0)]


def test_receivers_are_grouped_transitively_within_each_day(spark, data_dir):
    receivers_by_ts = {
        at(0): "AB",
        at(1): "BC",
        at(2): "DE",
        at(3): "F",
        at(days=1): "CD",
    }
    positions = [
        beacon(ts, receiver=receiver)
        for ts, receivers in receivers_by_ts.items()
        for receiver in receivers
    ]
    groups_df = reception.receiver_groups(
        spark, write_inputs(data_dir, positions=positions)
    )
    assert [
        row[1:]
        for row in to_sorted_tuples(
            groups_df, "ts", "receiver", "group_id", "group_size", "neighbours"
        )
    ] == [
        *[
            ("A", "A", 3, 1),
            ("B", "A", 3, 2),
            ("C", "A", 3, 1),
            ("D", "D", 2, 1),
            ("E", "D", 2, 1),
        ],
        *[("C", "C", 2, 1), ("D", "C", 2, 1)],
    ]


def test_airport_traffic_excludes_off_airport_movements(spark, data_dir):
    first_day = [
        *make_takeoff(at(0)),
        *make_landing(at(hours=1)),
        *make_takeoff(at(hours=2), src_call="Other"),
    ]
    off_airport = [
        *make_takeoff(at(hours=3), lat=48.1),
        *make_landing(at(hours=4), altitude=3000),
    ]
    write_inputs(
        data_dir,
        positions=[*first_day, *off_airport, *make_landing(at(days=1))],
        openaip_import=[AIRPORT_ROW],
    )
    traffic_df = flights.airport_traffic_1d(spark, str(data_dir))
    assert to_sorted_tuples(
        traffic_df, "first_ts", "last_ts", "takeoffs", "landings", "aircraft"
    ) == [
        (at(20), at(20, hours=2), 2, 1, 2),
        (at(20, days=1), at(20, days=1), 0, 1, 1),
    ]


def test_nearest_airport_uses_latest_position(spark, data_dir):
    write_inputs(
        data_dir,
        positions=[
            beacon(at(0)),
            beacon(at(1), lon=10.51),
            station_beacon(at(0), lon=10.49),
        ],
        statuses=[heartbeat(at(0)), heartbeat(at(0), src_call="Nowhere")],
        openaip_import=[
            AIRPORT_ROW,
            AIRPORT_ROW | {"line_no": 2, "name": "East", "lon": "01100.000E"},
        ],
    )
    assert to_sorted_tuples(
        reports.report_nearest_airports(spark, str(data_dir)),
        "src_call",
        "side",
        "airport_name",
    ) == [
        ("Alpha", "receiver", "Field"),
        ("FLR000001", "sender", "East"),
        ("Nowhere", "receiver", None),
    ]


def test_address_maps_to_first_matching_block(spark, data_dir):
    blocks = [["AA", "First", "000100", "0001FF"], ["BB", "Second", "000180", "00FFFF"]]
    write_inputs(
        data_dir,
        ddb_import=[
            {
                "line_no": line_no,
                "device_type": "I",
                "device_id": address,
                "tracked": "Y",
                "identified": "Y",
            }
            for line_no, address in enumerate(["0000FF", "000100", "0001FF", "000200"])
        ],
        resource_rows=[
            {"row_no": n, "file_name": "iso2_icao24bit.csv", "cells": row}
            for n, row in enumerate(blocks)
        ],
    )
    devices_df = senders.device_address_blocks(spark, str(data_dir))
    assert to_sorted_tuples(devices_df, "address", "block_iso2") == [
        (255, None),
        (256, "AA"),
        (511, "AA"),
        (512, "BB"),
    ]


def test_flight_statistics_count_all_receptions_but_exclude_implausible_measurements(
    spark, data_dir
):
    # The flight lasts from second 20 to 620 and includes three takeoff beacons and three landing beacons.
    peak = beacon(at(300), altitude=5000, speed=80)
    implausible = beacon(at(400), altitude=30000, speed=400, plausibility=1)
    delayed = beacon(at(200), speed=90, receiver="Charlie") | {"ts": at(hours=3)}
    positions = [
        *make_takeoff(at(0)),
        peak,
        peak,
        peak | {"receiver": "Bravo"},
        implausible,
        delayed,
        *make_landing(at(600)),
    ]
    positions += make_takeoff(at(0), src_call="FLR000002", altitude=1100)
    input_dir = write_inputs(
        data_dir, positions=positions, openaip_import=[AIRPORT_ROW], elevations=[TILE]
    )
    metrics = (
        "duration_s",
        "messages",
        "beacons",
        "receivers",
        "speed_max",
        "altitude_max",
        "height_max_m",
    )
    assert to_sorted_tuples(
        flights.flight_statistics(spark, input_dir), "takeoff_ts", *metrics
    ) == [(at(20), 600, 11, 9, 3, 90, 5000, pytest.approx(1524 - 432))]
