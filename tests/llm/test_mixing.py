from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from math import floor

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, length

from beaconry.llm.mixing import (
    MixConfig,
    round_robin_weights,
    fixed_weights,
    mix_sources,
    plan_mix,
)
from beaconry.llm.queries import MIX_CONFIG, build_mixing_report
from tests.llm.corpus import (
    PASSTHROUGH_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import get_sample_data_dir

SOURCE = "CASE WHEN doc_id % 2 = 0 THEN 'web' ELSE elt(int(pmod(doc_id, 5)) + 1, 'Zed', 'é', 'books', NULL, '') END"


@pytest.fixture(scope="module")
def corpus(spark) -> DataFrame:
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(400))) for doc_id in range(300)
    ] + [(4, "a copy")] * 150
    docs = documents(
        spark,
        rows + make_edge_case_rows(),
        [*PASSTHROUGH_COLUMNS, "share", "lot", "origin", "weight"],
    )
    return docs.withColumn("source", expr(f"IF(doc_id = 9002, 'hollow', {SOURCE})"))


def reference_targets(
    sizes: Counter, weights: dict, scale: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, redistributing any excess to sources still below their epoch cap."""
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining = Fraction(scale) * sizes.total()
    caps = {source: Fraction(max_epochs) * size for source, size in sizes.items()}
    while remaining and (
        eligible_sources := [
            source
            for source in sizes
            if weights[source] and targets[source] < caps[source]
        ]
    ):
        budget_per_weight = remaining / sum(
            weights[source] for source in eligible_sources
        )
        for source in eligible_sources:
            allocation = min(
                budget_per_weight * weights[source], caps[source] - targets[source]
            )
            targets[source] += allocation
            remaining -= allocation
    return targets


def assert_matches_mixture_targets(
    plan: list, weight_cycle: tuple, scale: float, max_epochs: float
) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, dict(zip(sources, weight_cycle * len(sources))), scale, max_epochs
    )
    assert all(
        (row.source_size, row.target)
        == pytest.approx((sizes[row.source], targets[row.source]))
        for row in plan
    )
    for source, target in targets.items():
        assert sampled_sizes[source] == min(
            floor(target + Fraction(1, 2)), floor(max_epochs * sizes[source])
        )


@pytest.mark.parametrize(("scale", "max_epochs"), [(1.5, 2), (0.3, 1), (9, 2.5)])
def test_plan_matches_sequential_allocation_per_source(corpus, scale, max_epochs):
    plan = plan_mix(
        corpus, MixConfig(round_robin_weights(3, 1, 2), scale, max_epochs, seed=7)
    )
    rows = plan.orderBy(expr("xxhash64(7L, doc)"), desc("taken")).collect()
    sizes = Counter(
        (row.doc_id, len(split_words(row.text))) for row in corpus.collect()
    )
    assert Counter((row.doc_id, row.size) for row in rows) == sizes
    assert_matches_mixture_targets(rows, (3, 1, 2), scale, max_epochs)
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        allocations = [0] * len(source_rows)
        remaining = sum(row.taken for row in source_rows)
        while remaining:
            for index, row in enumerate(source_rows):
                allocations[index] += min(row.size, remaining)
                remaining -= min(row.size, remaining)
        assert allocations == [row.taken for row in source_rows]


def test_plan_depends_on_seed_but_not_partitioning(corpus):
    def collect_plan(docs: DataFrame, seed: int) -> Counter:
        config = MixConfig(fixed_weights({"web": 1}), scale=0.1, seed=seed)
        return Counter(plan_mix(docs, config, size=length("text")).collect())

    assert (
        collect_plan(corpus, 0)
        == collect_plan(corpus.repartition(7), 0)
        != collect_plan(corpus, 1)
    )


def test_mixed_word_counts_match_source_budgets(corpus):
    input_rows = corpus.collect()
    total_words = sum(len(split_words(row.text)) for row in input_rows)
    mixed_df = mix_sources(
        corpus, MixConfig(fixed_weights({"web": 1, None: 3}), scale=0.4, max_epochs=9)
    )
    assert mixed_df.columns == [*corpus.columns, "epoch"]
    rows, word_counts = mixed_df.collect(), Counter()
    for row in rows:
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == {
        "web": round(0.1 * total_words),
        None: round(0.3 * total_words),
    }
    assert (
        max(row.epoch for row in rows if row.source == "web")
        == 0
        < max(row.epoch for row in rows)
    )
    assert len({row.text for row in rows} - {row.text for row in input_rows}) <= 2
    assert all(
        row[name] == name for row in rows for name in (*PASSTHROUGH_COLUMNS, "share")
    )


def test_mixing_report_on_sample_data(spark):
    rows = build_mixing_report(spark, get_sample_data_dir("sf0.01")).collect()
    assert_matches_mixture_targets(rows, (3, 1, 2), 1.5, 2)
    assert all(0 <= row.taken <= 2 * row.size for row in rows)


def test_empty_input(corpus):
    assert mix_sources(corpus.limit(0), MIX_CONFIG).collect() == []
