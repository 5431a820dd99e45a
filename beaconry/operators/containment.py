"""Point-in-polygon joins in the lon/lat plane.

Rings are exploded into edges, and each point is joined only to the edges in its latitude band. Containment
uses ray casting: a point is inside a ring if an eastward ray crosses an odd number of the ring's edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from beaconry.operators.relational import aggregate, skew_join

_BANDS_PER_DEGREE = 16


def _latitude_band(lat: str) -> str:
    return f"floor(greatest(-90D, least(90D, {lat})) * {_BANDS_PER_DEGREE})"


def _edges_by_band(areas: DataFrame) -> DataFrame:
    """Return one row per edge and band it crosses. Edges point north so shared borders give identical results."""
    endpoints = "sort_array(transform(array(ring[i], ring[i + 1]), vertex -> struct(vertex.lat, vertex.lon)))"
    return (
        areas.selectExpr("gid", "code", "posexplode(geom) AS (polygon_no, polygon)")
        .selectExpr("* EXCEPT (polygon)", "posexplode(polygon) AS (ring_no, ring)")
        .selectExpr(
            "* EXCEPT (ring)",
            "array_min(ring.lon) AS ring_west",
            f"transform(sequence(0, size(ring) - 2), i -> {endpoints}) AS edges",
        )
        .selectExpr("* EXCEPT (edges)", "explode(edges) AS edge")
        .selectExpr(
            "* EXCEPT (edge)",
            "edge[0] AS south",
            "edge[1] AS north",
            f"explode(sequence({_latitude_band('edge[0].lat')}, {_latitude_band('edge[1].lat')})) AS band",
        )
    )


def with_containing_area(
    points: DataFrame, areas: DataFrame, output_col: str, *, include_border: bool
) -> DataFrame:
    """Add the ``code`` of the area containing each point as ``output_col``, breaking ties by lowest ``gid``.

    ``points`` needs ``lon`` and ``lat`` and is scanned twice. ``areas`` needs ``gid``, ``code`` and ``geom``,
    an array of polygons made of closed rings: the exterior ring followed by any holes.
    """
    distinct_points = (
        points.select("lon", "lat")
        .filter("lon IS NOT NULL AND lat IS NOT NULL")
        .distinct()
    )
    cross_product = "(north.lon - south.lon) * (lat - south.lat) - (north.lat - south.lat) * (lon - south.lon)"
    point_edge_pairs = (
        distinct_points.selectExpr("*", f"{_latitude_band('lat')} AS band")
        .join(_edges_by_band(areas), "band")
        .filter(
            "lat BETWEEN south.lat AND north.lat AND lon BETWEEN ring_west AND greatest(south.lon, north.lon)"
        )
        # Partition by point: each one matches few edges, and all later aggregations group by it.
        .repartition("lon", "lat")
    )
    point_area_keys = ["lon", "lat", "gid", "code"]
    rings = aggregate(
        point_edge_pairs,
        [*point_area_keys, "polygon_no", "ring_no"],
        f"count_if(lat < north.lat AND {cross_product} > 0) % 2 = 1 AS inside",
        f"any({cross_product} = 0 AND lon >= least(south.lon, north.lon)) AS on_border",
    )
    polygons = aggregate(
        rings,
        [*point_area_keys, "polygon_no"],
        "any(inside AND ring_no = 0) AND NOT any(inside AND ring_no > 0) AS inside",
        "any(on_border) AS on_border",
    )
    contains_point = (
        "any(inside) OR any(on_border)"
        if include_border
        else "any(inside) AND NOT any(on_border)"
    )
    containing_areas = aggregate(
        polygons, point_area_keys, f"{contains_point} AS holds"
    ).filter("holds")
    area_by_point = aggregate(
        containing_areas, ["lon", "lat"], f"min_by(code, gid) AS {output_col}"
    )
    return skew_join(points, area_by_point, ["lon", "lat"]).selectExpr(
        *points.columns, output_col
    )
