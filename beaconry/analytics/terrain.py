"""Enrich positions with terrain elevation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from beaconry.functions.beacons import HAS_LOCATION
from beaconry.operators.raster import Raster
from beaconry.operators.relational import unique_column_name


def with_elevation(positions: DataFrame, terrain: Raster) -> DataFrame:
    """Fill null ``elevation`` values where terrain data is available.

    Rows that already have an elevation or lack a location pass through unchanged, without a shuffle.
    """
    if terrain.is_broadcast:
        # A broadcast lookup needs no shuffle, so splitting the input would only scan the positions twice.
        temp_column = unique_column_name("ground", positions)
        sampled_df = terrain.sample(
            positions,
            "IF(elevation IS NULL, location.lon, NULL)",
            "location.lat",
            temp_column,
        )
        return sampled_df.withColumn(
            "elevation", coalesce("elevation", temp_column)
        ).drop(temp_column)
    needs_elevation = f"elevation IS NULL AND {HAS_LOCATION}"
    filled_df = terrain.sample(
        positions.filter(needs_elevation).drop("elevation"),
        "location.lon",
        "location.lat",
        "elevation",
    )
    return positions.filter(f"NOT ({needs_elevation})").unionByName(filled_df)
