"""Single-linkage clustering of points on the sphere, avoiding all-pairs comparisons in dense areas.

Space is divided into cubes small enough that all points in a cube are linked, so only links between
neighbouring cubes need checking. Bounding boxes and one representative point per cube resolve most
pairs. Of the rest, sparse pairs are compared point by point and dense pairs are subdivided.
A 3D grid needs no special handling at the poles or the antimeridian, and time can be a fourth dimension.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame

from beaconry.functions.geo import DEFAULT_POINT, Point, to_cartesian, sphere_distance
from beaconry.functions.time import to_micros
from beaconry.operators.components import connected_components
from beaconry.operators.relational import aggregate, skew_join, union_all
from beaconry.storage.scratch import materialize

_SPATIAL_AXES = ("x", "y", "z")
_MAX_DIRECT_COMPARISONS = 4096
# Beyond this subdivision level, a cube is smaller than the precision of its coordinates.
_FINEST_LEVEL = 40
# Subdividing the time axis any further would overflow the cube index.
_FINEST_TIME_LEVEL = 24


def cluster_places(
    points: DataFrame,
    metres: float,
    max_direct_comparisons: int = _MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Return each distinct ``lon`` and ``lat`` pair with a ``cluster`` label.

    Points share a cluster if they are connected by a chain of links, each shorter than ``metres``.
    """
    grid_input = points.selectExpr("0 AS owner", "0L AS moment", "lon", "lat")
    return (
        _Grid(metres, gap=1, block_bits=2)
        .clusters(grid_input, max_direct_comparisons)
        .select("lon", "lat", "cluster")
    )


def cluster_tracks(
    points: DataFrame,
    key_col: str,
    time_col: str,
    metres: float,
    max_gap: timedelta,
    max_direct_comparisons: int = _MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Return each distinct combination of ``key_col``, ``time_col``, ``lon`` and ``lat`` with a ``cluster`` label.

    Points with the same key share a cluster if they are connected by a chain of links, each shorter
    than ``metres`` in distance and ``max_gap`` in time.
    """
    grid_input = points.selectExpr(
        f"{key_col} AS owner", f"unix_micros({time_col}) AS moment", "lon", "lat"
    )
    # Each key occupies few cubes at a time, so large blocks are cheap and avoid replicating most cubes.
    clustered = _Grid(metres, to_micros(max_gap), block_bits=4).clusters(
        grid_input, max_direct_comparisons
    )
    return clustered.selectExpr(
        f"owner AS {key_col}",
        f"timestamp_micros(moment) AS {time_col}",
        "lon",
        "lat",
        "cluster",
    )


@dataclass(frozen=True)
class _Grid:
    """A grid that links points with the same ``owner`` less than ``metres`` apart in space and ``gap`` in ``moment``.

    Neighbouring cubes are found by joining on blocks of ``2 ** block_bits`` cubes along each axis.
    """

    metres: float
    gap: int
    block_bits: int

    @property
    def side(self) -> float:
        """The cube side length, chosen so the diagonal is under ``metres`` and a link spans at most two cubes per axis."""
        return 0.55 * self.metres

    def clusters(self, points: DataFrame, max_direct_comparisons: int) -> DataFrame:
        scaled_coords = [
            f"{value} / {self.side}D AS {axis}"
            for axis, value in zip(_SPATIAL_AXES, to_cartesian(DEFAULT_POINT))
        ]
        scaled_coords.append(f"moment / {self.gap} AS t")
        grid_points = materialize(
            points.filter("abs(lon) + abs(lat) < double('inf')")
            .distinct()
            .selectExpr("*", *scaled_coords)
        )
        axis_gaps = {
            axis: f"greatest(a.{axis}_min - b.{axis}_max, b.{axis}_min - a.{axis}_max, 0)"
            for axis in (*_SPATIAL_AXES, "moment")
        }
        box_distance = f"sqrt({' + '.join(f'pow({axis_gaps[axis]}, 2)' for axis in _SPATIAL_AXES)})"
        may_link = f"{axis_gaps['moment']} < {self.gap} AND {box_distance} < {self.metres / self.side}D + 1e-9"
        members_linked = self._linked("a.member", "b.member")

        links = []
        pairs = self._neighbouring(_bounding_boxes(grid_points, 0))
        for level in count():
            is_sparse = f"a.places * double(b.places) <= {max_direct_comparisons} OR {level} = {_FINEST_LEVEL}"
            pairs = materialize(
                pairs.filter(may_link).selectExpr(
                    "a.home AS a",
                    "b.home AS b",
                    "a.cube AS cube_a",
                    "b.cube AS cube_b",
                    f"CASE WHEN {members_linked} THEN 'linked' WHEN {is_sparse} THEN 'sparse' ELSE 'crowded' END AS state",
                )
            )
            links.append(pairs.filter("state = 'linked'").select("a", "b"))
            links.append(
                self._linked_directly(
                    pairs.filter("state = 'sparse'"), grid_points, level
                )
            )
            dense_pairs = pairs.filter("state = 'crowded'")
            if dense_pairs.isEmpty():
                break
            pairs = _subdivide_pairs(
                dense_pairs.join(links[-2], ["a", "b"], "anti"),
                _bounding_boxes(grid_points, level + 1),
            )

        labels = connected_components(union_all(links))
        return skew_join(
            grid_points.selectExpr(*points.columns, f"{_ROOT_CUBE_KEY} AS node"),
            labels,
            ["node"],
        ).selectExpr(*points.columns, "coalesce(component, node) AS cluster")

    def _linked(self, a: str, b: str) -> str:
        distance = sphere_distance(Point.of(a), Point.of(b))
        return (
            f"abs({a}.moment - {b}.moment) < {self.gap} AND {distance} < {self.metres}D"
        )

    def _neighbouring(self, boxes: DataFrame) -> DataFrame:
        """Return candidate box pairs ``a`` and ``b`` that may be within two cubes in space and one in time."""
        # Time is the first element of the cube index and ``a`` sorts before ``b``, so only search forward in time.
        offset_ranges = [(0, 1), *[(-2, 2)] * len(_SPATIAL_AXES)]
        block_cols = [f"block_{axis}" for axis in range(len(offset_ranges))]

        def block_index(axis: int, offset: int = 0) -> str:
            return f"shiftright(box.cube.number[{axis}] + {offset}, {self.block_bits})"

        owner_col = "box.cube.owner"
        indexed_boxes = boxes.selectExpr(
            "box AS b",
            owner_col,
            *(f"{block_index(axis)} AS {name}" for axis, name in enumerate(block_cols)),
        )
        probes = boxes.selectExpr(
            "box AS a",
            owner_col,
            *(
                f"explode(sequence({block_index(axis, min_offset)}, {block_index(axis, max_offset)})) AS {block_cols[axis]}"
                for axis, (min_offset, max_offset) in enumerate(offset_ranges)
            ),
        )
        return probes.join(indexed_boxes, ["owner", *block_cols]).filter(
            "a.cube.number < b.cube.number"
        )

    def _linked_directly(
        self, pairs: DataFrame, points: DataFrame, level: int
    ) -> DataFrame:
        for endpoint in ("a", "b"):
            members = points.selectExpr(
                f"{_cube_key(level)} AS cube_{endpoint}",
                f"{_MEMBER} AS place_{endpoint}",
            )
            pairs = pairs.join(members, f"cube_{endpoint}")
        return pairs.filter(self._linked("place_a", "place_b")).select("a", "b")


def _cube_key(level: int) -> str:
    time_index = f"floor(t * {2 ** min(level, _FINEST_TIME_LEVEL)}D)"
    return f"struct(owner, array({time_index}, {', '.join(f'floor({axis} * {2**level}D)' for axis in _SPATIAL_AXES)}) AS number)"


_ROOT_CUBE_KEY = f"string({_cube_key(0)})"
_MEMBER = "struct(lon, lat, moment)"


def _bounding_boxes(points: DataFrame, level: int) -> DataFrame:
    """Return a bounding ``box`` per non-empty cube at subdivision ``level``. ``home`` is the key of its root cube."""
    extents = [
        f"{bound}({axis}) AS {axis}_{bound}"
        for axis in (*_SPATIAL_AXES, "moment")
        for bound in ("min", "max")
    ]
    keys = [
        f"{_ROOT_CUBE_KEY} AS home",
        f"{_cube_key(level)} AS cube",
        *([f"{_cube_key(level - 1)} AS parent"] if level else []),
    ]
    boxes = aggregate(
        points, keys, "count(*) AS places", f"min({_MEMBER}) AS member", *extents
    )
    return boxes.selectExpr("struct(*) AS box")


def _subdivide_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Replace each pair of cubes with all pairs of their non-empty child cubes."""
    pairs = pairs.select("cube_a", "cube_b")
    for endpoint in ("a", "b"):
        pairs = pairs.join(
            child_boxes.selectExpr(
                f"box.parent AS cube_{endpoint}", f"box AS {endpoint}"
            ),
            f"cube_{endpoint}",
        )
    return pairs
