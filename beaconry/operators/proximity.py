"""Proximity self-join: pair points from different entities that are close on several axes at once.

Most points are only near points of their own track, so replicating or comparing them is wasted work. Each
entity's points are therefore first aggregated into one bounding box per grid cell. Only the boxes are joined
to their neighbours, and points are paired only when their boxes are within tolerance.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from beaconry.operators.relational import aggregate, skew_join

# Side lengths of a grid cell and of the blocks used to join bounding boxes, as multiples of the tolerance.
_CELL, _BLOCK = 4, 16


def find_nearby_pairs(
    points: DataFrame, id_col: str, tolerances: Mapping[str, float]
) -> DataFrame:
    """Return all pairs of points, as structs ``a`` and ``b``, that are within tolerance on every axis.

    ``tolerances`` maps finite, numeric columns to their maximum difference. Each pair appears once,
    with the smaller ``id_col`` in ``a``. The points are scanned three times.
    """
    cell = f"array({', '.join(f'floor({axis} / {_CELL * tol}D)' for axis, tol in tolerances.items())})"
    extents = [
        f"{bound}({axis}) AS {axis}_{bound}"
        for axis in tolerances
        for bound in ("min", "max")
    ]
    boxes = aggregate(points, [f"struct({id_col}, {cell} AS cell) AS visit"], *extents)

    def block_index_expr(axis: str, value: str) -> str:
        return f"floor(({value}) / {_BLOCK * tolerances[axis]}D)"

    indexed_boxes = boxes.selectExpr(
        "struct(*) AS b",
        *(f"{block_index_expr(axis, f'{axis}_min')} AS {axis}" for axis in tolerances),
    )
    probe_boxes = boxes.selectExpr(
        "struct(*) AS a",
        *(
            f"explode(sequence({block_index_expr(axis, f'{axis}_min - {tol}')}, {block_index_expr(axis, f'{axis}_max + {tol}')})) AS {axis}"
            for axis, tol in tolerances.items()
        ),
    )
    gap_conditions = (
        f"greatest(a.{axis}_min - b.{axis}_max, b.{axis}_min - a.{axis}_max) <= {tol}"
        for axis, tol in tolerances.items()
    )
    box_pairs = probe_boxes.join(indexed_boxes, list(tolerances)).filter(
        f"a.visit.{id_col} < b.visit.{id_col} AND {' AND '.join(gap_conditions)}"
    )

    pairs = box_pairs.selectExpr("a.visit AS visit_a", "b.visit AS visit_b")
    for side in ("a", "b"):
        keyed_points = points.selectExpr(
            f"struct({id_col}, {cell} AS cell) AS visit_{side}", f"struct(*) AS {side}"
        )
        pairs = skew_join(pairs, keyed_points, [f"visit_{side}"], "inner")
    return pairs.filter(
        " AND ".join(
            f"abs(a.{axis} - b.{axis}) <= {tol}" for axis, tol in tolerances.items()
        )
    ).select("a", "b")
