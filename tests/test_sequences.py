"""Tests that window operations over sliced histories match a single window per key."""

from __future__ import annotations

import random

import pytest

from beaconry.functions.time import MINUTE
from beaconry.operators.relational import collapse_duplicates, expand_duplicates
from beaconry.operators.sequences import (
    asof_join,
    assign_slices,
    running_total,
    with_context,
    with_overlap,
)
from tests.support import assert_same_rows, at, table, to_sorted_tuples

PER_KEY_WINDOW = "(PARTITION BY key ORDER BY ts)"


@pytest.fixture(scope="module")
def history(spark):
    """Build rows for a dense key, a sparse key (one or two rows per slice, long gaps) and a single-row key."""
    rng = random.Random(1)
    times = {
        "dense": rng.sample(range(20_000), 600),
        "sparse": rng.sample(range(-200_000, 200_000), 90),
        "lone": [5],
    }
    rows = [
        (key, at(s), rng.choice([None] * 30 + [s]))
        for key, seconds in times.items()
        for s in seconds
    ]
    return table(spark, "key string, ts timestamp, value int", rows)


@pytest.mark.parametrize(
    ("context", "functions"),
    [
        ({"before": 2}, ["lag(ts)", "lag(ts, 2)"]),
        ({"after": 3}, ["lead(value)", "lead(ts, 3)"]),
        ({"latest_where": "value IS NOT NULL"}, ["last(value, true)"]),
        (
            {"before": 2, "after": 1, "latest_where": "value > 0"},
            ["lag(ts, 2)", "lead(ts)", "max(nullif(greatest(value, 0), 0))"],
        ),
    ],
)
def test_window_context_spans_slice_boundaries(history, context, functions):
    def build_window_exprs(window):
        return [
            f"{function} OVER {window} AS c{i}" for i, function in enumerate(functions)
        ]

    df, window = with_context(
        assign_slices(history, ["key"], "ts", slice_rows=2), ["key"], ["ts"], **context
    )
    sliced_df = (
        df.selectExpr("*", *build_window_exprs(window))
        .filter("own")
        .drop("own", "slice")
    )
    assert_same_rows(
        sliced_df, history.selectExpr("*", *build_window_exprs(PER_KEY_WINDOW))
    )


def test_overlap_includes_all_neighbours_within_interval(history):
    def build_neighbour_exprs(window):
        neighbours = {
            func: f"unix_seconds({func}(ts) OVER {window})" for func in ("lag", "lead")
        }
        return [
            f"IF(abs({expr} - unix_seconds(ts)) <= 120, {expr}, 0) AS {func}"
            for func, expr in neighbours.items()
        ]

    df, window = with_overlap(history, ["key"], "ts", 2 * MINUTE)
    assert_same_rows(
        df.selectExpr("*", *build_neighbour_exprs(window))
        .filter("own")
        .drop("own", "slice"),
        history.selectExpr("*", *build_neighbour_exprs(PER_KEY_WINDOW)),
    )


def test_running_total_accumulates_across_buckets(history):
    weight = "pmod(unix_seconds(ts), 7)"
    expected_df = history.selectExpr(
        "*",
        f"sum({weight}) OVER {PER_KEY_WINDOW} AS running",
        f"sum({weight}) OVER (PARTITION BY key) AS total",
    )
    assert_same_rows(
        running_total(history, ["key"], "unix_seconds(ts) DIV 1000", ["ts"], weight),
        expected_df,
    )


@pytest.mark.parametrize("slice_rows", [10, 1_000_000])
def test_asof_join_matches_latest_row_with_unbounded_lookback(history, slice_rows):
    right_df = history.filter("value IS NOT NULL")
    left_df = history.union(history).select("key", "ts")
    right_rows = to_sorted_tuples(right_df, "key", "ts")
    expected = [
        (key, ts, max((t for k, t in right_rows if k == key and t <= ts), default=None))
        for key, ts in to_sorted_tuples(left_df)
    ]
    joined_df = asof_join(left_df, right_df, "key", "ts", "mark", slice_rows)
    assert (
        to_sorted_tuples(joined_df.selectExpr("key", "ts", "mark.ts AS marked"))
        == expected
    )


def test_collapse_and_expand_duplicates_round_trip(spark):
    df = table(spark, "name string", [("a",)] * 25 + [(None,)] * 10 + [("b",)])
    expanded_df = expand_duplicates(collapse_duplicates(df), chunk=10)
    assert_same_rows(expanded_df.select("name"), df)
    assert to_sorted_tuples(expanded_df.filter("name = 'a'"), "copy") == [
        (i,) for i in range(1, 26)
    ]
