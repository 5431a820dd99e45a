"""Skew-resistant window operations over each key's time-ordered history.

A window partitioned by key alone sends all rows of a hot key to one task. These operators split
each history into time slices and give every slice the minimal context it needs from the others.
Only that context, a few rows per key and slice, ever passes through a window partitioned by key alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from beaconry.functions.time import DAY, HOUR, bucket, shift_timestamp
from beaconry.operators.relational import aggregate, skew_join, union_all

# Slice duration wherever it does not depend on the row count.
FIXED_SLICE = HOUR
# Slices with more rows than this are split.
SLICE_ROWS = 100_000


class SlicedRows(NamedTuple):
    """Rows to run window functions on, and the window spec to use after ``OVER``.

    ``own`` is false for context rows copied from other slices; drop them after applying the window functions.
    """

    rows: DataFrame
    window: str


def _window_spec(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"({partition_clause}ORDER BY {', '.join(order)} {frame})"


_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _find_oversized_slices(slice_counts: DataFrame, slice_rows: int) -> DataFrame:
    """Return slices whose row count (``load``) exceeds ``slice_rows``, with the number of ``parts`` each needs."""
    return slice_counts.filter(f"load > {slice_rows}").selectExpr(
        "*", f"ceil(load / {slice_rows}) AS parts"
    )


def assign_slices(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    raw: DataFrame | None = None,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add ``slice``: the start of the row's day, or of a shorter interval if its key has too many rows that day.

    If ``rows`` is the output of a shuffle, it is cheaper to count the upstream ``raw`` rows instead.
    """
    day_expr = f"{bucket(time_col, DAY)} AS slice_day"
    daily_counts = aggregate(
        rows if raw is None else raw,
        [*keys, day_expr],
        "count(*) AS load",
        f"unix_micros(min({time_col})) AS busy_from",
        f"unix_micros(max({time_col})) AS busy_until",
    )
    part_width = "(busy_until - busy_from) DIV parts + 1"
    part_start = f"timestamp_micros(unix_micros({time_col}) - pmod(unix_micros({time_col}) - busy_from, {part_width}))"
    rows_with_counts = skew_join(
        rows.selectExpr("*", day_expr),
        _find_oversized_slices(daily_counts, slice_rows),
        [*keys, "slice_day"],
    )
    return rows_with_counts.selectExpr(
        *rows.columns, f"greatest({part_start}, slice_day) AS slice"
    )


def with_context(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    before: int = 0,
    after: int = 0,
    latest_where: str | None = None,
) -> SlicedRows:
    """Add context rows so ``lag`` and ``lead`` work across ``slice`` boundaries, regardless of gaps between slices.

    Each slice gets copies of the ``before`` rows that precede it, the ``after`` rows that follow it and,
    for forward filling, the latest earlier row that matches ``latest_where``. ``order`` must start
    with a non-null timestamp column and be unique within a key.
    """
    slice_window = _window_spec(["slice", *keys], order)
    key_window = _window_spec(keys, order)
    row_struct = f"struct({', '.join(column for column in rows.columns if column not in (*keys, 'slice'))})"

    # The boundary rows of all slices are sorted per key. In that window, a slice's first boundary row
    # collects the preceding rows, and its last boundary row collects the following ones.
    boundary_conditions = (
        [f"lead(slice, {before}) OVER {slice_window} IS NULL"] if before else []
    )
    boundary_conditions += (
        [f"lag(slice, {after}) OVER {slice_window} IS NULL"] if after else []
    )
    preceding_exprs = [
        f"lag({row_struct}, {offset}) OVER {key_window}"
        for offset in range(1, before + 1)
    ]
    following_exprs = [
        f"lead({row_struct}, {offset}) OVER {key_window}"
        for offset in range(1, after + 1)
    ]
    if latest_where:
        sort_key = f"struct({', '.join(order)})"
        full_slice_window = _window_spec(["slice", *keys], order, _UNBOUNDED_FRAME)
        # A slice with no matching row still needs one boundary row to receive its context.
        boundary_conditions.append(
            f"{sort_key} = (max(struct(({latest_where}) IS TRUE, {sort_key} AS place)) OVER {full_slice_window}).place"
        )
        preceding_exprs.append(
            f"last(IF({latest_where}, {row_struct}, NULL), true) OVER {_window_spec(keys, order, _PRECEDING_FRAME)}"
        )
    context_exprs = [
        f"IF(lag(slice) OVER {key_window} <=> slice, NULL, {expr})"
        for expr in preceding_exprs
    ]
    context_exprs += [
        f"IF(lead(slice) OVER {key_window} <=> slice, NULL, {expr})"
        for expr in following_exprs
    ]

    sliced = rows.repartition(*keys, "slice")
    context_rows = (
        sliced.selectExpr("*", f"{' OR '.join(boundary_conditions)} AS at_edge")
        .filter("at_edge")
        .selectExpr(
            *keys,
            "slice",
            f"array_distinct(array({', '.join(context_exprs)})) AS borrowed",
        )
        .selectExpr(*keys, "slice", "inline(borrowed)", "false AS own")
        .filter(f"{order[0]} IS NOT NULL")
        .repartition(*keys, "slice")
    )
    return SlicedRows(
        sliced.selectExpr("*", "true AS own").unionByName(context_rows), slice_window
    )


def slices_within(time_col: str, tolerance: timedelta) -> str:
    """Build a generator expression for the one or two hourly slices within ``tolerance`` of a timestamp."""
    if 2 * tolerance > FIXED_SLICE:
        raise ValueError("a slice must be at least twice as long as the reach")
    first = bucket(shift_timestamp(time_col, -tolerance), FIXED_SLICE)
    last = bucket(shift_timestamp(time_col, tolerance), FIXED_SLICE)
    return f"explode(IF({first} = {last}, array({first}), array({first}, {last})))"


def with_overlap(
    rows: DataFrame, keys: Sequence[str], time_col: str, overlap: timedelta
) -> SlicedRows:
    """Split each history into overlapping slices, for operations that ignore rows more than ``overlap`` away.

    This takes a single shuffle. It suits rows on a time grid, where the row count per hour is bounded.
    """
    sliced = rows.selectExpr("*", f"{slices_within(time_col, overlap)} AS slice")
    return SlicedRows(
        sliced.selectExpr("*", f"slice = {bucket(time_col, FIXED_SLICE)} AS own"),
        _window_spec(["slice", *keys], [time_col]),
    )


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    band_expr: str,
    order: Sequence[str],
    weight: str = "1",
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``weight`` per key, and ``total``, the key's overall sum.

    ``band_expr`` buckets the rows into coarse bands and must be non-null and non-decreasing along ``order``.
    Each band is summed independently, then offset by the total of the preceding bands. The rows are scanned twice.
    """
    banded = rows.selectExpr("*", f"{band_expr} AS band")
    offsets = aggregate(banded, [*keys, "band"], f"sum({weight}) AS weight").selectExpr(
        *keys,
        "band",
        f"sum(weight) OVER {_window_spec(keys, ['band'], _CUMULATIVE_FRAME)} - weight AS band_offset",
        f"sum(weight) OVER {_window_spec(keys, ['band'], _UNBOUNDED_FRAME)} AS total",
    )
    return banded.join(offsets, [*keys, "band"]).selectExpr(
        "* EXCEPT (band, band_offset)",
        f"band_offset + sum({weight}) OVER {_window_spec([*keys, 'band'], order, _CUMULATIVE_FRAME)} AS running",
    )


def asof_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    time_col: str,
    output_col: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the key's latest ``lookup`` record at or before each row, however old, as the struct ``output_col``.

    Both sides must have the columns ``key`` and ``time_col``. The pair must be non-null and unique in ``lookup``;
    input rows where either is null are dropped. Oversized slices are salted by input partition (``lane``),
    and the slice's lookup records are replicated for every salt value. Both sides are scanned twice.
    """
    slice_keys = [key, "slice"]
    slice_expr = f"{bucket(time_col, FIXED_SLICE)} AS slice"
    fields = ", ".join(column for column in lookup.columns if column != key)
    # Filtering here, rather than leaving it to each join, lets the branches below share their shuffles.
    not_null_condition = (
        f"{key} IS NOT NULL AND {bucket(time_col, FIXED_SLICE)} IS NOT NULL"
    )
    probes = rows.filter(not_null_condition).selectExpr(
        "*", slice_expr, "true AS is_probe"
    )
    lookup = lookup.selectExpr(
        key,
        time_col,
        slice_expr,
        f"struct({fields}) AS {output_col}",
        "false AS is_probe",
    )

    slice_counts = aggregate(probes, slice_keys, "count(*) AS load")
    latest_per_slice = aggregate(
        lookup, slice_keys, f"max_by({output_col}, {time_col}) AS closing"
    )
    prior_slices_window = _window_spec(
        [key], ["slice", "load IS NULL"], _CUMULATIVE_FRAME
    )
    carried_forward = (
        union_all([slice_counts, latest_per_slice])
        .selectExpr(
            *slice_keys,
            "load",
            f"last(closing, true) OVER {prior_slices_window} AS {output_col}",
        )
        .filter(f"load > 0 AND {output_col} IS NOT NULL")
        .selectExpr(
            *slice_keys,
            f"{output_col}.{time_col} AS {time_col}",
            output_col,
            "false AS is_probe",
        )
    )
    oversized_slices = _find_oversized_slices(slice_counts, slice_rows)
    probes = probes.selectExpr("*", "spark_partition_id() AS origin")
    probe_salt = "pmod(origin, coalesce(parts, 1)) AS lane"
    lookup_salts = "explode(sequence(0, coalesce(parts, 1) - 1)) AS lane"
    timeline = union_all(
        skew_join(side, oversized_slices, slice_keys).selectExpr("*", salt_expr)
        for side, salt_expr in [
            (probes, probe_salt),
            (lookup.unionByName(carried_forward), lookup_salts),
        ]
    )
    latest_match = f"last({output_col}, true) OVER {_window_spec([*slice_keys, 'lane'], [time_col, 'is_probe'], _CUMULATIVE_FRAME)}"
    return (
        timeline.selectExpr(
            *rows.columns, "is_probe", f"{latest_match} AS {output_col}"
        )
        .filter("is_probe")
        .drop("is_probe")
    )
