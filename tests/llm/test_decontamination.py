"""Tests that compare benchmark contamination detection with exact containment for every item-document pair."""

from __future__ import annotations

import random
import re

import pytest

from beaconry.llm import decontamination
from tests.llm.corpus import (
    PASSTHROUGH_COLUMNS,
    Rows,
    collect_and_check,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def benchmark(spark, items: Rows):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 0])
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    items = [
        (n, generate_text(rng, length))
        for n, length in enumerate([5, 6, 9, 14, 20, 37, 59, 200, 900])
    ]
    texts = [
        f"{generate_text(rng, n_padding_words)} {apply_random_edits(rng, item, n_edits)} {generate_text(rng, n_padding_words)}"
        for _, item in items
        for n_padding_words, n_edits in [(0, 0), (30, 1), (300, 2), (10, 4), (3000, 0)]
    ]
    texts.append(items[4][1].upper().replace(" ", ",\n"))
    rows = [
        *enumerate(texts),
        (None, items[3][1]),
        *[(-1, items[5][1])] * 2,
        *make_edge_case_rows(),
    ]
    items += [
        items[3],
        (50, None),
        (51, "One"),
        (52, " ".join(items[7][1].split()[20:23])),
    ]

    result = decontamination.find_contamination(
        documents(spark, rows, [*PASSTHROUGH_COLUMNS, "leaks"]), benchmark(spark, items)
    )
    shingles_by_item = {item_id: shingles(text) for item_id, text in items}
    for row in collect_and_check(result, rows):
        doc_shingles = set().union(*(shingles(row.text, width) for width in (1, 3, 5)))
        containment = {
            item_id: len(item & doc_shingles) / len(item)
            for item_id, item in shingles_by_item.items()
            if item
        }
        ranked_items = sorted(containment.items(), key=lambda entry: -entry[1])
        assert list(map(tuple, row.leaks)) == [
            (item_id, score) for item_id, score in ranked_items if score >= 0.5
        ]


def test_larger_items_need_smaller_signatures():
    detail_levels = [
        decontamination.tune_search_params(n_shared, 1e-4)[0]
        for n_shared in (1, 4, 32, 256, 4096)
    ]
    assert detail_levels == sorted(detail_levels, reverse=True)
    assert detail_levels[-1] < -5


def test_empty_tables(spark):
    rows = [(1, "one two three four five")]
    assert (
        decontamination.drop_contaminated(
            documents(spark, rows), benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        decontamination.find_contamination(
            documents(spark, []), benchmark(spark, rows)
        ).collect()
        == []
    )
