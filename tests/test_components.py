"""Tests for connected components."""

from __future__ import annotations

import random

from beaconry.operators.components import connected_components
from tests.support import (
    group_by_label,
    find_connected_components,
    table,
    to_sorted_tuples,
)


def test_matches_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = [(n, n + 1) for n in range(400)]
    star = [(1000, n) for n in range(1001, 1300)]
    random_edges = [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(220)]
    edges = [*chain, *star, *random_edges, (1, 0)]
    labels = to_sorted_tuples(
        connected_components(table(spark, "a bigint, b bigint", [*edges, (9999, 9999)]))
    )
    assert len(labels) == len(dict(labels))
    assert group_by_label(labels) == find_connected_components(edges)


def test_empty_graph_has_no_components(spark):
    assert connected_components(table(spark, "a string, b string", [])).count() == 0
