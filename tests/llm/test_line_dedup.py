"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache

import pytest

from beaconry.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    PASSTHROUGH_COLUMNS,
    Rows,
    collect_and_check,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def alignments(
    left: list[str], right: list[str], max_edits: int
) -> set[tuple[int, int]]:
    """Return the (match count, edit count) of every word alignment of two lines within ``max_edits``."""

    @cache
    def align_prefixes(n: int, m: int, edit_budget: int) -> set[tuple[int, int]]:
        if min(n, m, edit_budget) < 0:
            return set()
        scores = {(0, 0)} if n == m == 0 else set()
        if n and m and left[n - 1] == right[m - 1]:
            scores |= {
                (matches + 1, edits)
                for matches, edits in align_prefixes(n - 1, m - 1, edit_budget)
            }
        for previous in ((n - 1, m - 1), (n - 1, m), (n, m - 1)):
            scores |= {
                (matches, edits + 1)
                for matches, edits in align_prefixes(*previous, edit_budget - 1)
            }
        return scores

    return align_prefixes(len(left), len(right), max_edits)


def brute_force(rows: Rows, max_edits: int, similarity: float) -> Counter:
    def is_near_duplicate(left: list[str], right: list[str]) -> bool:
        scores = (
            alignments(left, right, max_edits)
            if len(set(left) - set(right)) <= max_edits
            else ()
        )
        return any(
            matches >= similarity * (matches + edits) for matches, edits in scores
        )

    seen, results = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in (text or "").split("\n"):
            words = split_words(line)
            if words and words in seen:
                n_exact += 1
            elif words and any(
                abs(len(words) - len(other)) <= max_edits
                and is_near_duplicate(words, other)
                for other in seen
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            seen.append(words)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            n_exact,
            n_near,
        )
    return Counter(results[row] for row in rows)


@pytest.mark.parametrize(
    ("max_edits", "similarity"), [(1, 0.875), (2, 0.75), (2, 0.25)]
)
def test_matches_brute_force(spark, max_edits, similarity):
    rng = random.Random(max_edits)
    base_lines = [generate_text(rng, rng.randint(4, 16)) for _ in range(25)]
    base_lines += [" ".join(rng.choices("ab", k=rng.randint(7, 10))) for _ in range(25)]
    short_lines = [
        " ".join(rng.choices("uvwxyz", k=rng.randint(1, 4))) for _ in range(90)
    ]

    def generate_line() -> str:
        return rng.choice(["", " ", "\t"]) + apply_random_edits(
            rng, rng.choice(base_lines), rng.choice([0, 1, 1, 2, 3])
        )

    rows = [
        (
            n,
            "\n".join(
                rng.choice([generate_line(), generate_line(), generate_line(), ""])
                for _ in range(6)
            ),
        )
        for n in range(80)
    ]
    rows += [
        (100 + n, f"page {n} of the report was last changed on a Monday")
        for n in range(60)
    ]
    rows += [(200 + n, "\n".join(short_lines[n::30])) for n in range(30)]
    rows += make_edge_case_rows()
    rng.shuffle(rows)
    result = dedup_lines(
        documents(spark, rows, [*PASSTHROUGH_COLUMNS, "n_near_lines"]),
        max_edits,
        similarity,
    )
    actual = Counter(
        (row.doc_id, row.text, row.n_exact_lines, row.n_near_lines)
        for row in collect_and_check(result, rows)
    )
    assert actual == brute_force(rows, max_edits, similarity)
    assert actual[101, "", 0, 1] == 1


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
