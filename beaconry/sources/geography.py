"""Parse and validate airport, country and time zone reference data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beaconry.functions.text import SIGNED_DECIMAL, SMALL_NUMBER, matches
from beaconry.operators.containment import with_containing_area
from beaconry.operators.relational import aggregate
from beaconry.sources.schemas import AIRPORT_FIELDS

# Degrees and decimal minutes (three decimal places), followed by the hemisphere.
_LATITUDE = r"[0-9]{4}\.[0-9]{3}[NS]"
_LONGITUDE = r"[0-9]{5}\.[0-9]{3}[EW]"


def _parse_degrees(column: str, degree_digits: int) -> str:
    magnitude = f"try_cast(left({column}, {degree_digits}) AS double) + try_cast(substr({column}, {degree_digits + 1}, 6) AS double) / 60"
    return f"IF(right({column}, 1) IN ('S', 'W'), 0 - ({magnitude}), {magnitude})"


def airports(lines: DataFrame, timezones: DataFrame | None = None) -> DataFrame:
    """Deduplicate airports across files and parse values to degrees and metres. ``tzid`` is null without ``timezones``."""
    valid_df = lines.filter(
        f"{matches('lat', _LATITUDE)} AND {matches('lon', _LONGITUDE)} AND {matches('elev', SIGNED_DECIMAL + 'm')}"
        f" AND (style IS NULL OR {matches('style', SMALL_NUMBER)})"
    )
    parsed_df = aggregate(
        valid_df, AIRPORT_FIELDS, "min(line_no) AS line_no"
    ).selectExpr(
        "line_no",
        "name",
        "code",
        "country AS iso2",
        f"{_parse_degrees('lon', 3)} AS lon",
        f"{_parse_degrees('lat', 2)} AS lat",
        "try_cast(replace(elev, 'm') AS double) AS altitude",
        "try_cast(style AS smallint) AS style",
        "string(NULL) AS tzid",
    )
    return parsed_df if timezones is None else with_timezones(parsed_df, timezones)


def with_timezones(airports: DataFrame, timezones: DataFrame) -> DataFrame:
    """Set ``tzid`` to the time zone that contains or touches each airport."""
    return with_containing_area(
        airports.drop("tzid"), timezones, "tzid", include_border=True
    )


def _select_valid_boundaries(boundaries: DataFrame, layer: str) -> DataFrame:
    has_coordinates = (
        "forall(ring, vertex -> vertex.lon IS NOT NULL AND vertex.lat IS NOT NULL)"
    )
    is_valid_ring = f"array_size(ring) >= 4 AND {has_coordinates} AND try_element_at(ring, 1) = try_element_at(ring, -1)"
    is_valid_polygon = (
        f"array_size(polygon) > 0 AND forall(polygon, ring -> {is_valid_ring})"
    )
    is_valid_geometry = (
        f"array_size(geom) > 0 AND forall(geom, polygon -> {is_valid_polygon})"
    )
    vertices = "flatten(flatten(geom))"
    return boundaries.filter(
        f"layer = '{layer}' AND code IS NOT NULL AND {is_valid_geometry}"
    ).selectExpr(
        "gid",
        "layer",
        "code",
        "size(geom) AS polygons",
        "size(flatten(geom)) - size(geom) AS holes",
        f"size({vertices}) AS vertices",
        *(
            f"array_{bound}({vertices}.{axis}) AS {axis}_{bound}"
            for axis in ("lon", "lat")
            for bound in ("min", "max")
        ),
        "geom",
    )


def countries(boundaries: DataFrame) -> DataFrame:
    """Return countries whose rings are complete and closed, with geometry counts and bounding boxes."""
    return _select_valid_boundaries(boundaries, "country")


def timezones(boundaries: DataFrame) -> DataFrame:
    """Return time zones whose rings are complete and closed, with geometry counts and bounding boxes."""
    return _select_valid_boundaries(boundaries, "timezone")
