"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beaconry.llm import jaccard
from beaconry.llm.token_groups import TokenGroup
from tests.llm.corpus import (
    PASSTHROUGH_COLUMNS,
    Rows,
    collect_and_check,
    documents,
    apply_random_edits,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
)


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows: Rows, width: int, percent: int) -> dict:
    shingle_sets = {row: shingles(row[1], width) for row in rows}
    components = {row: {row} for row in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        row: (
            len(shingle_sets[row]),
            min(doc_id for doc_id, _ in components[row]),
            len(components[row]),
        )
        for row in shingle_sets
    }


def make_near_duplicate_clusters() -> Rows:
    """Build dense and sparse clusters, an edit chain, texts sharing a passage and pairs at the similarity thresholds."""
    rng = random.Random(8)
    texts, passage = [], generate_text(rng, 60)
    for n_words, n_copies, max_edits in [
        (120, 60, 2),
        (200, 40, 6),
        (60, 30, 2),
        *[(80, 3, 2)] * 15,
    ]:
        original = generate_text(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(n_copies)
        ]
    texts.append(generate_text(rng, 100))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [
        f"{passage} {generate_text(rng, rng.choice([0, 1, 2, 3, 5, 8, 12, 40]))}"
        for _ in range(40)
    ]
    for prefix, lengths in [
        ("a", (11, 12)),
        ("b", (10, 11)),
        ("c", (8, 9)),
        ("d", (7, 8)),
    ]:
        texts += [" ".join(f"{prefix}{n}" for n in range(length)) for length in lengths]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(("width", "percent", "cell_sets"), [(3, 90, 256), (5, 80, 3)])
def test_matches_brute_force(spark, monkeypatch, width, percent, cell_sets):
    monkeypatch.setattr(jaccard, "CELL_SETS", cell_sets)
    rows = make_near_duplicate_clusters()
    result = jaccard.near_duplicates(
        documents(spark, rows, [*PASSTHROUGH_COLUMNS, "component_id"]),
        width,
        percent / 100,
    )
    actual = {
        (row.doc_id, row.text): (row.n_shingles, row.component_id, row.component_size)
        for row in collect_and_check(result, rows)
    }
    assert actual == brute_force(rows, width, percent)


def generate_templated_documents(n_docs: int) -> Rows:
    """Fill a 20-slot template, with four possible values per slot. Every tenth document is a variant of an earlier one."""
    rng = random.Random(3)
    template_parts = [generate_text(rng, 14) for _ in range(20)]
    values_by_doc = []
    for doc_id in range(n_docs):
        slot_values = rng.choices("abcd", k=20)
        if doc_id % 10 == 9:
            n_changed = rng.randint(3, 8)
            slot_values[n_changed:] = rng.choice(values_by_doc)[n_changed:]
        values_by_doc.append(slot_values)
    return [
        (
            doc_id,
            " ".join(
                f"{template_parts[slot]} {value}{slot}"
                for slot, value in enumerate(slot_values)
            ),
        )
        for doc_id, slot_values in enumerate(values_by_doc)
    ]


@pytest.mark.parametrize(("cell_sets", "most_pairs"), [(256, 60), (32, 600)])
def test_grouping_limits_candidate_pairs_for_templated_documents(
    spark, monkeypatch, cell_sets, most_pairs
):
    original_compare = jaccard._linked_parts
    pair_counts = []

    def count_and_compare(pairs, *args):
        pair_counts.append(pairs.count())
        return original_compare(pairs, *args)

    monkeypatch.setattr(jaccard, "_linked_parts", count_and_compare)
    monkeypatch.setattr(jaccard, "CELL_SETS", cell_sets)
    monkeypatch.setattr(jaccard, "LOT_GROUPS", 4)
    rows = generate_templated_documents(800)
    result = jaccard.near_duplicates(documents(spark, rows), 3, 0.9).collect()
    actual = {
        (row.doc_id, row.text): (row.n_shingles, row.component_id, row.component_size)
        for row in result
    }
    assert actual == brute_force(rows, 3, 90)
    assert 40 < sum(row.component_id != row.doc_id for row in result) < 80
    assert sum(pair_counts) <= most_pairs


@settings(max_examples=300, deadline=None)
@given(
    *[
        st.lists(
            st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 3)),
            min_size=1,
            max_size=6,
        )
    ]
    * 2,
    st.fractions(Fraction(1, 5), 1, max_denominator=10),
)
def test_token_groups_find_all_links_after_arrow_round_trip(left, right, threshold):
    def round_trip_group(members: list) -> TokenGroup:
        token_sets, part_ids = zip(*members)
        group = TokenGroup.of(
            [np.array(sorted(tokens)) for tokens in token_sets], np.array(part_ids)
        )
        return TokenGroup.from_arrow(
            pa.array([dict(zip(TokenGroup._fields, group.stored()))])[0]
        )

    expected = {
        (p, q)
        for a, p in left
        for b, q in right
        if len(a & b) >= threshold * len(a | b)
    }
    assert round_trip_group(left).links(round_trip_group(right), threshold) == expected


def test_empty_input(spark):
    assert jaccard.near_duplicates(documents(spark, [])).collect() == []


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=6),
    st.fractions(Fraction(1, 5), 1, max_denominator=10),
)
def test_prefix_filter_retains_all_similar_pairs(token_sets, threshold):
    def get_prefix_bounds(tokens: set) -> dict:
        group = TokenGroup.of([np.array(sorted(tokens))])
        n_groups = np.array(
            [sum(token in other for other in token_sets) for token in group.tokens]
        )
        return {
            token: bounds for token, *bounds in zip(*group.rarest(n_groups, threshold))
        }

    for small, large in combinations(sorted(token_sets, key=len), 2):
        if len(small & large) >= threshold * len(small | large):
            small_prefix, large_prefix = get_prefix_bounds(small), get_prefix_bounds(
                large
            )
            matches = [
                (*small_prefix[token], large_prefix[token][0])
                for token in small_prefix.keys() & large_prefix
            ]
            assert any(
                can_match_larger
                and max_large_size >= len(large)
                and max_small_size >= len(small)
                for max_large_size, can_match_larger, max_small_size in matches
            )
