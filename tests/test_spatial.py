"""Tests that spatial joins match brute-force results."""

from __future__ import annotations

import math
import random

import pytest

from beaconry.functions.geo import EARTH_RADIUS_M, DEFAULT_POINT, plane_distance_bound
from beaconry.operators.clustering import cluster_places
from beaconry.operators.containment import with_containing_area
from beaconry.operators.nearest import nearest, nearest_within
from beaconry.operators.raster import Raster
from tests.support import (
    create_input_df,
    group_by_label,
    find_connected_components,
    table,
    to_sorted_tuples,
)

POINTS_SCHEMA = "id int, lon double, lat double"


def metres(a, b) -> float:
    (lon_a, lat_a), (lon_b, lat_b) = map(math.radians, a), map(math.radians, b)
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))


def generate_random_points(rng, count, lon, lat, spread):
    return [
        (lon + rng.uniform(-spread, spread), lat + rng.uniform(-spread, spread))
        for _ in range(count)
    ]


def create_points_df(spark, points):
    return table(spark, POINTS_SCHEMA, [(i, *point) for i, point in enumerate(points)])


def find_nearest_site(point, sites) -> int:
    return min(
        range(len(sites)),
        key=lambda i: (
            (sites[i][0] - point[0]) ** 2 + (sites[i][1] - point[1]) ** 2,
            i,
        ),
    )


def test_nearest_is_exact_at_any_distance(spark):
    rng = random.Random(2)
    sites = [
        (1.0, 60.0),
        (-1.0, 60.0),
        (1.0, 60.0),
        *generate_random_points(rng, 300, 0, 0, 1),
        *generate_random_points(rng, 30, 0, 0, 50),
    ]
    points = [
        (0.0, 60.0),
        (-180.0, -90.0),
        (900.0, 0.0),
        *generate_random_points(rng, 400, 0, 0, 2),
        *generate_random_points(rng, 400, 0, 0, 170),
    ]
    result_df = nearest(
        create_points_df(spark, [*points, (None, None), (math.nan, 1.0)]),
        create_points_df(spark, sites),
        "site",
    )
    expected = [find_nearest_site(point, sites) for point in points] + [None, None]
    assert to_sorted_tuples(result_df.selectExpr("id", "site.id AS site")) == list(
        enumerate(expected)
    )


def test_nearest_handles_points_and_sites_outside_grid_bounds(spark):
    rng = random.Random(5)
    regions = [(0, 0, 50), (2048, -2048, 1), (0, 0, 1e4), (-1e9, 30, 10)]
    sites, points = (
        [
            point
            for region in regions
            for point in generate_random_points(rng, count, *region)
        ]
        for count in (15, 60)
    )
    result_df = nearest(
        create_points_df(spark, [*points, (math.inf, 0.0), (1e308, 0.0)]),
        create_points_df(spark, sites),
        "site",
    )
    # For the last point all distances overflow, so they tie.
    expected = [find_nearest_site(point, sites) for point in points] + [None, 0]
    assert to_sorted_tuples(result_df.selectExpr("id", "site.id AS site")) == list(
        enumerate(expected)
    )


def test_nearest_keeps_points_when_there_are_no_sites(spark):
    result_df = nearest(
        create_points_df(spark, [(1.0, 2.0)]), create_points_df(spark, []), "site"
    )
    assert to_sorted_tuples(result_df.selectExpr("id", "site.id AS site")) == [
        (0, None)
    ]


def test_radius_search_finds_sites_near_poles_and_antimeridian(spark):
    rng = random.Random(3)
    regions = [(0, 0, 0.1), (10, 80, 0.3), (179.9, -40, 0.1), (50, 89.9, 0.1)]
    sites, points = (
        [
            point
            for region in regions
            for point in generate_random_points(rng, count, *region)
        ]
        for count in (10, 100)
    )
    result_df = nearest_within(
        create_points_df(spark, points),
        create_points_df(spark, sites),
        plane_distance_bound(DEFAULT_POINT, 2500),
        "site",
    )
    pairs = set(to_sorted_tuples(result_df.selectExpr("id", "site.id AS site")))
    nearest_pairs = {
        (i, find_nearest_site(point, sites)) for i, point in enumerate(points)
    }
    assert (
        {
            (i, site)
            for i, site in nearest_pairs
            if metres(points[i], sites[site]) < 2500
        }
        <= pairs
        <= nearest_pairs
    )


def make_ring(*vertices):
    return [{"lon": float(x), "lat": float(y)} for x, y in (*vertices, vertices[0])]


@pytest.mark.parametrize("include_border", [False, True])
def test_point_in_polygon_join(spark, include_border):
    concave_ring = make_ring((0, 0), (4, 0), (4, 4), (2, 3), (0, 4))
    areas = [
        {
            "gid": 2,
            "code": "land",
            "geom": [
                [concave_ring, make_ring((1, 1), (1, 2), (2, 2), (2, 1))],
                [make_ring((8, 0), (9, 1), (8, 2))],
            ],
        },
        {
            "gid": 1,
            "code": "next",
            "geom": [[make_ring((4, 0), (4, 4), (6, 4), (6, 0))]],
        },
        {
            "gid": 3,
            "code": "over",
            "geom": [[make_ring((2.5, 0.5), (3.5, 0.5), (3, 1.5))]],
        },
    ]
    inside = {
        (0.5, 3.0): "land",
        (0.5, 1.0): "land",
        (3.0, 1.0): "land",
        (8.25, 1.0): "land",
        (5.0, 2.0): "next",
    }
    outside = dict.fromkeys(
        [
            (1.5, 1.5),
            (2.0, 3.5),
            (2.0, 4.0),
            (-1.0, 0.0),
            (7.0, 1.0),
            (0.0, 5.0),
            (None, None),
        ]
    )
    border = {
        (4.0, 2.0): "next",
        (1.0, 1.5): "land",
        (2.0, 3.0): "land",
        (1.0, 3.5): "land",
        (2.0, 0.0): "land",
    }
    expected = inside | outside | (border if include_border else dict.fromkeys(border))
    result_df = with_containing_area(
        create_points_df(spark, expected),
        create_input_df(spark, "boundaries", areas),
        "area",
        include_border=include_border,
    )
    assert {
        (lon, lat): area for _, lon, lat, area in to_sorted_tuples(result_df)
    } == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_raster_lookup(spark, broadcast_bytes):
    grid = {"north": 2.0, "cell_size": 1.0, "height": 2}
    tiles = [
        {"rid": 2, "west": 1.0, "width": 2, "cells": [20, 21, 22], **grid},
        {
            "rid": 1,
            "west": -1.0,
            "width": 3,
            "cells": [10, 11, -32768, 13, None, 15],
            **grid,
        },
        {
            "rid": 0,
            "west": -1.0,
            "width": 3,
            "cells": [9] * 6,
            **grid,
            "cell_size": -1.0,
        },
    ]
    expected = {
        (-1.0, 2.0): 10,
        (0.0, 1.5): 11,
        (-0.5, 1.0): 13,
        (1.5, 0.5): 15,
        (2.0, 2.0): 21,
    }
    expected |= dict.fromkeys(
        [
            (1.5, 1.5),
            (0.5, 0.5),
            (2.5, 0.5),
            (3.0, 2.0),
            (0.0, 0.0),
            (1e300, 1.0),
            (None, 1.0),
        ]
    )
    terrain = Raster(create_input_df(spark, "elevations", tiles), broadcast_bytes)
    result_df = terrain.sample(
        create_points_df(spark, expected), "lon", "lat", "height"
    )
    assert {
        (lon, lat): height for _, lon, lat, height in to_sorted_tuples(result_df)
    } == expected


@pytest.mark.parametrize("direct_comparisons", [60, 1_000_000])
def test_clusters_match_connected_components_of_nearby_points(
    spark, direct_comparisons
):
    rng = random.Random(4)
    chain = [(30 + i * 0.00449, 0.0) for i in range(20)] + [
        (30 + 19 * 0.00449 + 0.0045, 0.0)
    ]
    dense_points = [
        point
        for i, gap in enumerate([0.0054, 0.0056, 0.0058])
        for y in (0, gap)
        for point in generate_random_points(rng, 40, i, y, 0.0006)
    ]
    wraparound_points = [
        (179.999, 5.0),
        (-179.999, 5.0),
        (0.0, 89.999),
        (180.0, 89.999),
    ]
    points = [
        *chain,
        *dense_points,
        *wraparound_points,
        *generate_random_points(rng, 150, 10, 50, 0.04),
    ]
    result_df = cluster_places(
        create_points_df(spark, points + chain), 500, direct_comparisons
    )
    edges = [(a, b) for a in points for b in points if metres(a, b) < 500]
    assert group_by_label(
        ((lon, lat), cluster) for lon, lat, cluster in to_sorted_tuples(result_df)
    ) == find_connected_components(edges)
