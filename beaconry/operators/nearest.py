"""Exact nearest-neighbour joins in the lon/lat plane, implemented as equi-joins on grid cells.

Every site is indexed by one cell at each level of a multi-resolution grid. A search of any radius
then probes at most 3 x 3 cells at the level that matches the radius.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from beaconry.functions.geo import DEFAULT_POINT, Point, plane_distance
from beaconry.operators.relational import aggregate, skew_join

# Cell side lengths in degrees. The outermost cells of a grid are unbounded, and the coarsest grid has a single cell.
_CELL_SIZES = [4.0**power for power in range(-2, 7)]
_HALF_PLANE = _CELL_SIZES[-1] / 2
_HAS_FINITE_COORDS = "abs(lon) < double('inf') AND abs(lat) < double('inf')"
_CELL_KEYS = ["side", "cell_x", "cell_y"]
_SITE = Point.of("site")

# Points in the same tile share a short list of candidate sites. The diagonal is rounded up.
_TILE_SIZE = 0.25
_TILE_DIAGONAL = 0.354


def _index(coordinate: str) -> str:
    return f"floor(least(greatest({coordinate} + {_HALF_PLANE}D, 0D), {_CELL_SIZES[-1] - _CELL_SIZES[0]}D) / side)"


def _tile_centre(coordinate: str) -> str:
    """Snap a coordinate to its tile centre. Extreme values are left unchanged to avoid rounding errors."""
    centre = f"(floor({coordinate} / {_TILE_SIZE}D) + 0.5D) * {_TILE_SIZE}D"
    return f"IF(abs({coordinate}) < {_HALF_PLANE}D, {centre}, {coordinate})"


def _explode_grid_cells(points: DataFrame) -> DataFrame:
    cell_sizes = ", ".join(f"{size}D" for size in _CELL_SIZES)
    return points.selectExpr("*", f"explode(array({cell_sizes})) AS side").selectExpr(
        "*", f"{_index('lon')} AS cell_x", f"{_index('lat')} AS cell_y"
    )


def _index_sites(sites: DataFrame) -> DataFrame:
    return _explode_grid_cells(sites.filter(_HAS_FINITE_COORDS)).selectExpr(
        *_CELL_KEYS, f"struct({', '.join(sites.columns)}) AS site"
    )


def _join_sites_within_radius(points: DataFrame, site_index: DataFrame) -> DataFrame:
    """Join each point to every ``site`` within its search radius ``reach``, adding the distance as ``gap``."""
    cell_size_cases = " ".join(
        f"WHEN reach <= {size}D THEN {size}D" for size in _CELL_SIZES
    )
    x_indices, y_indices = (
        f"sequence({_index(f'{axis} - reach')}, {_index(f'{axis} + reach')})"
        for axis in DEFAULT_POINT
    )
    return (
        points.selectExpr(
            "*", f"CASE {cell_size_cases} ELSE {_CELL_SIZES[-1]}D END AS side"
        )
        .selectExpr(
            "*", f"explode({x_indices}) AS cell_x", f"explode({y_indices}) AS cell_y"
        )
        .join(site_index, _CELL_KEYS)
        .selectExpr(
            *points.columns, "site", f"{plane_distance(DEFAULT_POINT, _SITE)} AS gap"
        )
        .filter("gap <= reach")
    )


def nearest_within(
    points: DataFrame, sites: DataFrame, radius: str, output_col: str
) -> DataFrame:
    """Return the distinct points that have a site within ``radius`` degrees, with the nearest as struct ``output_col``.

    Both inputs need ``lon`` and ``lat``. Ties between equidistant sites are broken by their first column.
    """
    pairs = _join_sites_within_radius(
        points.filter(_HAS_FINITE_COORDS).selectExpr("*", f"{radius} AS reach"),
        _index_sites(sites),
    )
    return aggregate(
        pairs, points.columns, f"min(struct(gap, site)).site AS {output_col}"
    )


def nearest(points: DataFrame, sites: DataFrame, output_col: str) -> DataFrame:
    """Add each point's nearest site at any distance as struct ``output_col``, or null if it lacks finite coordinates.

    The search runs once per non-empty tile instead of once per point, so ``points`` is scanned
    twice. See :func:`nearest_within` for required columns and tie-breaking.
    """
    tile_keys = ["patch_x", "patch_y"]
    tiled_points = points.selectExpr(
        "*",
        *(
            f"IF({_HAS_FINITE_COORDS}, {_tile_centre(axis)}, NULL) AS {key}"
            for axis, key in zip(DEFAULT_POINT, tile_keys)
        ),
    )
    centres = (
        tiled_points.filter("patch_x IS NOT NULL")
        .select(*tile_keys)
        .distinct()
        .selectExpr(
            "*", *(f"{key} AS {axis}" for axis, key in zip(DEFAULT_POINT, tile_keys))
        )
    )
    site_index = _index_sites(sites)

    # Any site sharing a cell with the tile centre gives an upper bound on the centre's nearest-site distance.
    # The nearest site to any point in the tile is at most one diagonal farther from the centre than that bound.
    representative_sites = aggregate(
        site_index, _CELL_KEYS, "min(struct(site.lon, site.lat)) AS site"
    )
    search_radii = aggregate(
        _explode_grid_cells(centres).join(representative_sites, _CELL_KEYS),
        [*tile_keys, *DEFAULT_POINT],
        f"min({plane_distance(DEFAULT_POINT, _SITE)}) + {_TILE_DIAGONAL}D AS reach",
    )
    candidate_sites = (
        _join_sites_within_radius(search_radii, site_index)
        .selectExpr("*", "min(gap) OVER (PARTITION BY patch_x, patch_y) AS least_gap")
        .filter(f"gap <= least_gap + {_TILE_DIAGONAL}D")
    )
    candidates_by_tile = aggregate(
        candidate_sites, tile_keys, "collect_list(site) AS candidates"
    )
    nearest_site = f"array_min(transform(candidates, site -> struct({plane_distance(DEFAULT_POINT, _SITE)} AS gap, site AS site))).site"
    return skew_join(tiled_points, candidates_by_tile, tile_keys).selectExpr(
        *points.columns, f"{nearest_site} AS {output_col}"
    )
