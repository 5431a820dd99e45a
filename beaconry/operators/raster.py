"""Sample raster values at point locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from beaconry.operators.relational import aggregate, skew_join

NO_DATA = -32768
BROADCAST_BYTES = 64 << 20


class Raster:
    """A tiled raster of square cells, indexed for repeated point lookups.

    Tiles have ``rid``, the corner coordinates ``west`` and ``north``, ``cell_size``, ``width``, ``height``
    and ``cells`` in row-major order. The tile index and the cell data are each broadcast if their estimated
    size is within ``broadcast_bytes``. Larger cell data is joined by tile row, which shuffles the points once.
    If both are broadcast, ``is_broadcast`` is true and the points are not shuffled.
    """

    def __init__(self, tiles: DataFrame, broadcast_bytes: int = BROADCAST_BYTES):
        tiles = tiles.filter("cell_size > 0 AND width > 0 AND height > 0")
        extent_percentiles, cell_bytes, tile_count = tiles.selectExpr(
            "approx_percentile(greatest(width, height) * cell_size, array(0.5, 1.0))",
            "sum(size(cells) * (2.2D + 64D / width))",
            "count(*)",
        ).first()
        median_extent, max_extent = (
            min(max(extent, 0.01), 360.0) for extent in extent_percentiles or (1.0, 1.0)
        )
        # Size the index grid so that most squares lie within a single tile, but no tile spans too many squares.
        self._side = max(median_extent / 4, max_extent / 64)
        index_bytes = 64 * tile_count * (max_extent / self._side + 3) ** 2

        x_range = f"sequence({self._square('west - cell_size')}, {self._square('west + (width + 1D) * cell_size')})"
        y_range = f"sequence({self._square('north - (height + 1D) * cell_size')}, {self._square('north + cell_size')})"
        index_entries = tiles.selectExpr(
            "struct(rid, west, north, cell_size, width, height) AS tile",
            f"explode({x_range}) AS square_x",
            f"explode({y_range}) AS square_y",
        )
        self._index = aggregate(
            index_entries,
            ["square_x", "square_y"],
            "sort_array(collect_list(tile)) AS tiles",
        )
        self._strips = tiles.filter("size(cells) > 0").selectExpr(
            "rid",
            "posexplode(transform(sequence(1, size(cells), width), start -> slice(cells, start, width)))"
            " AS (cell_row, strip)",
        )
        if index_bytes <= broadcast_bytes:
            self._index = broadcast(self._index)
        if (cell_bytes or 0) <= broadcast_bytes:
            self._strips = broadcast(self._strips)
        self.is_broadcast = max(index_bytes, cell_bytes or 0) <= broadcast_bytes

    def _square(self, coordinate: str) -> str:
        return f"floor(greatest(-180D, least(180D, {coordinate})) / {self._side}D)"

    def sample(
        self, points: DataFrame, lon: str, lat: str, output_col: str
    ) -> DataFrame:
        """Add the raster value at each point as ``output_col``, or null where there is no data.

        Where tiles overlap, the lowest ``rid`` takes precedence, even if it has no data at that point.
        """
        col_offset = "(point_x - tile.west) / tile.cell_size"
        row_offset = "(tile.north - point_y) / tile.cell_size"
        contains_point = f"point_x >= tile.west AND point_y <= tile.north AND {col_offset} < tile.width AND {row_offset} < tile.height"
        gridded_points = points.selectExpr(
            "*",
            f"{lon} AS point_x",
            f"{lat} AS point_y",
            f"IF(point_x + point_y IS NULL, NULL, {self._square('point_x')}) AS square_x",
            f"{self._square('point_y')} AS square_y",
        )
        points_with_cell = (
            skew_join(gridded_points, self._index, ["square_x", "square_y"])
            .selectExpr(
                "* EXCEPT (tiles)",
                f"get(filter(tiles, tile -> {contains_point}), 0) AS tile",
            )
            .selectExpr(
                "* EXCEPT (tile)",
                "tile.rid",
                # Points without a tile never match; salt their join key so they don't all land in one task.
                f"coalesce(int({row_offset}), hash(point_x, point_y)) AS cell_row",
                f"int({col_offset}) AS cell_column",
            )
        )
        return skew_join(
            points_with_cell, self._strips, ["rid", "cell_row"]
        ).selectExpr(
            *points.columns,
            f"nullif(int(get(strip, cell_column)), {NO_DATA}) AS {output_col}",
        )
