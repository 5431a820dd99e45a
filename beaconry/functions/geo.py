"""SQL expressions for distances and bearings between lon/lat points in degrees."""

from __future__ import annotations

import math
from typing import NamedTuple

from beaconry.functions.text import quote

EARTH_RADIUS_M = 6371008.77

# The sixteen points of the compass, clockwise from north.
COMPASS_POINTS = (
    "N",
    "NNE",
    "NE",
    "ENE",
    "E",
    "ESE",
    "SE",
    "SSE",
    "S",
    "SSW",
    "SW",
    "WSW",
    "W",
    "WNW",
    "NW",
    "NNW",
)


class Point(NamedTuple):
    """SQL expressions for a point's longitude and latitude."""

    lon: str = "lon"
    lat: str = "lat"

    @classmethod
    def of(cls, struct_column: str) -> Point:
        """Create a point from a struct column with ``lon`` and ``lat`` fields."""
        return cls(f"{struct_column}.lon", f"{struct_column}.lat")


DEFAULT_POINT = Point()


def sphere_distance(a: Point, b: Point) -> str:
    """Return the great-circle distance in metres, using the haversine formula."""
    haversine = (
        f"pow(sin(radians({b.lat} - {a.lat}) / 2), 2)"
        f" + cos(radians({a.lat})) * cos(radians({b.lat})) * pow(sin(radians({b.lon} - {a.lon}) / 2), 2)"
    )
    return f"({2 * EARTH_RADIUS_M}D * asin(sqrt({haversine})))"


def to_cartesian(point: Point) -> tuple[str, str, str]:
    """Convert a point to Earth-centred Cartesian coordinates in metres.

    The distance between two points along any axis never exceeds their great-circle distance.
    """
    lon = f"radians({point.lon})"
    lat = f"radians({point.lat})"
    xy_radius = f"{EARTH_RADIUS_M}D * cos({lat})"
    return (
        f"{xy_radius} * cos({lon})",
        f"{xy_radius} * sin({lon})",
        f"{EARTH_RADIUS_M}D * sin({lat})",
    )


def plane_distance(a: Point, b: Point) -> str:
    """Return the Euclidean distance in degrees in the lon/lat plane, without antimeridian wrap-around."""
    delta_lon = f"({b.lon} - {a.lon})"
    delta_lat = f"({b.lat} - {a.lat})"
    return f"sqrt({delta_lon} * {delta_lon} + {delta_lat} * {delta_lat})"


def plane_distance_bound(point: Point, radius_m: float) -> str:
    """Return an upper bound on the planar distance to any location within ``radius_m`` metres of the point.

    Near the poles and the antimeridian, points that are close on the sphere can be any distance apart in the plane.
    """
    arc = math.degrees(radius_m / EARTH_RADIUS_M)
    delta_lon = f"({arc}D / cos(radians(abs({point.lat}) + {arc}D)))"
    return f"IF(abs({point.lat}) + {arc}D < 90 AND abs({point.lon}) + {delta_lon} < 180, hypot({delta_lon}, {arc}D), 720D)"


def plane_azimuth(a: Point, b: Point) -> str:
    """Return the planar azimuth in degrees clockwise from north, in [0, 360), or null if the points coincide."""
    delta_lon = f"{b.lon} - {a.lon}"
    delta_lat = f"{b.lat} - {a.lat}"
    return f"IF({delta_lon} = 0 AND {delta_lat} = 0, NULL, pmod(degrees(atan2({delta_lon}, {delta_lat})), 360D))"


def sphere_bearing(a: Point, b: Point) -> str:
    """Return the initial great-circle bearing from ``a`` to ``b``, in [0, 360)."""
    delta_lon = f"radians({b.lon} - {a.lon})"
    lat_a = f"radians({a.lat})"
    lat_b = f"radians({b.lat})"
    north = (
        f"cos({lat_a}) * sin({lat_b}) - sin({lat_a}) * cos({lat_b}) * cos({delta_lon})"
    )
    return f"pmod(degrees(atan2(sin({delta_lon}) * cos({lat_b}), {north})), 360D)"


def compass_point(azimuth: str) -> str:
    """Return the nearest of the sixteen compass points. Ties round clockwise, and null maps to ``N``."""
    names = ", ".join(map(quote, COMPASS_POINTS))
    return f"array({names})[int(pmod(floor((coalesce({azimuth}, 0D) + 11.25D) / 22.5D), 16))]"


def sector(bearing: str, rotation: str) -> str:
    """Round a bearing to whole degrees, add ``rotation`` and return the centre of its 30-degree sector."""
    return (
        f"int(try_cast((rint({bearing}) + {rotation} + 15) % 360 AS int) DIV 30 * 30)"
    )


def feet_to_metres(feet: str) -> str:
    # Divide last so that whole-metre results have no floating-point error.
    return f"({feet} * 3048D / 10000)"
