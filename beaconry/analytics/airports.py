"""Enrich locations with their nearest airport."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beaconry.functions.geo import DEFAULT_POINT, Point, plane_azimuth, sphere_distance
from beaconry.operators.nearest import nearest

_AIRPORT_COLUMNS = (
    "line_no",
    "name",
    "code",
    "iso2",
    "lon",
    "lat",
    "altitude",
    "style",
)


def with_nearest_airport(locations: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the nearest airport's attributes, and the distance and azimuth to it."""
    airport = Point.of("airport")
    return nearest(locations, airports.select(*_AIRPORT_COLUMNS), "airport").selectExpr(
        "* EXCEPT (airport)",
        *(f"airport.{column} AS airport_{column}" for column in _AIRPORT_COLUMNS),
        f"{sphere_distance(DEFAULT_POINT, airport)} AS airport_distance",
        f"{plane_azimuth(DEFAULT_POINT, airport)} AS airport_radial",
    )
