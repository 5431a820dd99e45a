"""Tests for track clustering and encounter detection against brute-force and hand-computed results."""

from __future__ import annotations

import math
import random
from itertools import combinations, combinations_with_replacement

import pytest

from beaconry.analytics.tracks import find_concurrent_senders, detect_encounters
from beaconry.functions.geo import EARTH_RADIUS_M
from beaconry.functions.time import SECOND
from beaconry.operators.clustering import cluster_tracks
from beaconry.operators.proximity import find_nearby_pairs
from tests.support import (
    at,
    beacon,
    create_input_df,
    group_by_label,
    find_connected_components,
    table,
    to_sorted_tuples,
)


def metres(a: tuple, b: tuple) -> float:
    (lon1, lat1), (lon2, lat2) = (map(math.radians, point) for point in (a, b))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(haversine))


@pytest.mark.parametrize("direct_comparisons", [2, 4096])
def test_cluster_tracks_matches_brute_force(spark, direct_comparisons):
    rng, points = random.Random(11), set()
    # Generate clusters on both sides of the antimeridian, with timestamps often exactly the gap threshold apart.
    for _ in range(150):
        name = rng.choice("ab")
        second = 10 * rng.randrange(40)
        lon = rng.uniform(0, 0.02)
        lat = rng.uniform(0, 0.01)
        for _ in range(4):
            wrapped_lon = (lon + rng.uniform(0, 0.001) - 0.01) % 360 - 180
            points.add(
                (
                    name,
                    at(second + rng.choice([0, 5, 10])),
                    wrapped_lon,
                    lat + rng.uniform(0, 0.001),
                )
            )
    edges = (
        (a, b)
        for a, b in combinations_with_replacement(points, 2)
        if a[0] == b[0]
        and abs(a[1] - b[1]) < 30 * SECOND
        and metres(a[2:], b[2:]) < 500
    )
    points_df = table(
        spark, "name string, ts timestamp, lon double, lat double", points
    )
    actual = to_sorted_tuples(
        cluster_tracks(points_df, "name", "ts", 500, 30 * SECOND, direct_comparisons)
    )
    assert group_by_label(
        (row[:4], row[4]) for row in actual
    ) == find_connected_components(edges)


def test_find_nearby_pairs_matches_brute_force(spark):
    rng = random.Random(12)
    points = sorted(
        {
            (rng.choice("abcd"), rng.randrange(-90, 90), rng.randrange(-200, 200))
            for _ in range(900)
        }
    )
    pairs_df = find_nearby_pairs(
        table(spark, "name string, x long, y long", points), "name", {"x": 3, "y": 10}
    )
    assert to_sorted_tuples(pairs_df) == [
        (*a, *b)
        for a, b in combinations(points, 2)
        if a[0] < b[0] and abs(a[1] - b[1]) <= 3 and abs(a[2] - b[2]) <= 10
    ]


def test_counts_devices_by_overlapping_tracks(spark):
    def make_track(start: int, lon: float, num_points: int = 3, **fields) -> list[dict]:
        return [
            beacon(at(start + 29 * step), lon=lon, **fields)
            for step in range(num_points)
        ]

    # The second track starts at the last timestamp of the first, and the third lies within the second.
    multi_device = (
        make_track(0, 10.0)
        + make_track(58, 11.0, num_points=9)
        + make_track(100, 12.0)
        + make_track(1000, 10.0)
    )
    noise = (
        make_track(0, 10.0, src_call="Solo") * 2
        + make_track(0, 11.0, 2, src_call="Solo")
        + make_track(100, 13.0, error=1)
    )
    assert to_sorted_tuples(
        find_concurrent_senders(
            create_input_df(spark, "positions", multi_device + noise)
        )
    ) == [
        ("FLR000001", 4, 3, 2, at(58)),
        ("Solo", 1, 0, 1, None),
    ]


def test_encounter_ends_after_gap_over_five_minutes(spark):
    midnight = 12 * 3600
    times = [midnight - 100, midnight + 200, midnight + 501]
    tug = [beacon(at(second), src_call="Tug") for second in times]
    glider = [
        beacon(at(time + 29), lat=48.001, src_call="Glider", altitude=1499 - n)
        for n, time in enumerate(times)
    ]
    excluded_beacons = [
        beacon(at(times[0] - 30), src_call="Early"),
        beacon(at(times[0] - 10), src_call="Low", altitude=500),
        beacon(at(times[0]), src_call="Parked", speed=0),
        # A later reception of the same beacon is ignored as a duplicate.
        beacon(at(times[2]), src_call="Tug", lat=48.001) | {"ts": at(times[2] + 1)},
    ]
    encounters_df = detect_encounters(
        create_input_df(spark, "positions", 2 * tug + glider + excluded_beacons)
    )
    assert to_sorted_tuples(encounters_df) == [
        (
            "Glider",
            "Tug",
            at(times[0]),
            at(times[1]),
            2,
            pytest.approx(111.2, abs=0.1),
            498,
        ),
        (
            "Glider",
            "Tug",
            at(times[2]),
            at(times[2]),
            1,
            pytest.approx(111.2, abs=0.1),
            497,
        ),
    ]
