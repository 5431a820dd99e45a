"""Elevation enrichment fills only null elevations and avoids redundant scans of the positions."""

from __future__ import annotations

import pytest

from beaconry.analytics.terrain import with_elevation
from beaconry.operators.raster import BROADCAST_BYTES, Raster
from tests.support import TILE, at, beacon, create_input_df, to_sorted_tuples


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES])
def test_fills_only_null_elevations_within_raster_coverage(spark, broadcast_bytes):
    beacons = [
        *[beacon(at(0), elevation=None)] * 2,
        beacon(at(1), elevation=7),
        beacon(at(2), lon=None, elevation=None),
        beacon(at(3), lat=None, elevation=None),
        beacon(at(4), elevation=None) | {"location": None},
        beacon(at(5), elevation=8) | {"location": None},
        beacon(at(6), lon=20.0, elevation=None),
    ]
    positions_df = create_input_df(spark, "positions", beacons)
    enriched_df = with_elevation(
        positions_df,
        Raster(create_input_df(spark, "elevations", [TILE]), broadcast_bytes),
    )
    expected = [
        (0, 432),
        (0, 432),
        (1, 7),
        (2, None),
        (3, None),
        (4, None),
        (5, 8),
        (6, None),
    ]
    assert to_sorted_tuples(enriched_df, "ts", "elevation") == [
        (at(second), elevation) for second, elevation in expected
    ]
    assert enriched_df.dtypes == positions_df.dtypes
    assert (
        enriched_df.drop("elevation")
        .exceptAll(positions_df.drop("elevation"))
        .isEmpty()
    )


def test_small_raster_scans_positions_once(spark, tmp_path):
    path = str(tmp_path / "positions")
    create_input_df(
        spark, "positions", [beacon(at(0), elevation=None), beacon(at(1), elevation=7)]
    ).write.parquet(path)
    enriched_df = with_elevation(
        spark.read.parquet(path), Raster(create_input_df(spark, "elevations", [TILE]))
    )
    assert (
        enriched_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("FileScan parquet")
        == 1
    )
