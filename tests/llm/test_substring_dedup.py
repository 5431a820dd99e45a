"""Test substring deduplication against a brute-force count of all sliding windows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beaconry.llm import bwt
from beaconry.llm.substring_dedup import SHARD_BYTES, remove_duplicate_substrings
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


def brute_force(rows: Rows, length: int) -> dict:
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        content[start : start + length]
        for content in contents
        for start in range(len(content) - length + 1)
    )
    results = {}
    for row, content in zip(rows, contents):
        duplicate_mask = np.zeros(len(content), bool)
        for start in range(len(content) - length + 1):
            if counts[content[start : start + length]] > 1:
                duplicate_mask[start : start + length] = True
        runs = [
            list(positions)
            for is_duplicate, positions in groupby(
                range(len(content)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        results[row] = (
            [(run[0], run[-1] + 1) for run in runs],
            np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes(),
        )
    return results


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=60).map(bytes),
    st.integers(1, 25),
)
def test_bounded_lcp_from_bwt_matches_brute_force(content, limit):
    data = np.frombuffer(content, np.uint8)
    rotation_prefixes = sorted(
        (content * (limit + 1))[start : start + limit] for start in range(len(content))
    )
    transform = np.roll(data, 1)[bwt.sort_rotations(data, limit)]
    expected = [0, *(len(commonprefix(pair)) for pair in pairwise(rotation_prefixes))]
    assert bwt.compute_bounded_lcp(transform, limit).tolist() == expected


@pytest.mark.parametrize(("length", "shard_bytes"), [(400, SHARD_BYTES), (48, 120)])
def test_matches_brute_force(spark, length, shard_bytes):
    rng = random.Random(length)
    original = generate_text(rng, 400)
    passage = generate_text(rng, 90)
    at_threshold, below_threshold = (
        "".join(rng.choices("abcdef", k=n)) for n in (length, length - 1)
    )
    texts = [apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(12)]
    texts += [
        f"{generate_text(rng, rng.randint(0, 70))} {passage} {generate_text(rng, rng.randint(0, 70))}"
        for _ in range(30)
    ]
    texts += [
        f"{delimiter}{part}{delimiter}"
        for part in (at_threshold, below_threshold)
        for delimiter in "<>"
    ]
    texts += [
        "x" * length,
        "y" * (length + 1),
        "ab " * 2000,
        f"{generate_text(rng, 80)}|" * 2,
    ]
    # Two adjacent documents whose concatenation equals a third must not match it.
    full_text = "".join(rng.choices("ghijkl", k=length + 20))
    texts += [full_text[: length // 2], full_text[length // 2 :], full_text]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = remove_duplicate_substrings(
        documents(spark, rows, [*PASSTHROUGH_COLUMNS, "kept"]), length, shard_bytes
    )
    actual = {
        (row.doc_id, row.text): (list(map(tuple, row.repeats)), row.kept)
        for row in collect_and_check(result, rows)
    }
    assert actual == brute_force(rows, length)


def test_empty_input(spark):
    assert (
        remove_duplicate_substrings(documents(spark, []), min_words=51).collect() == []
    )


def flag_repeated_words(rows: Rows, width: int) -> dict:
    """Return, for each row, the word positions covered by an n-gram that occurs more than once in the corpus."""
    tokenized_docs = (split_words(text) for _, text in rows)
    ngrams_by_doc = [
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for doc_ngrams in ngrams_by_doc for ngram in doc_ngrams)
    return {
        row: {
            start + offset
            for start, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        for row, doc_ngrams in zip(rows, ngrams_by_doc)
    }


def test_removes_duplicate_passages_with_short_words_or_different_whitespace(spark):
    rng = random.Random(4)
    at_threshold, below_threshold = (
        " ".join(rng.choices("abcdefgh", k=count)) for count in (51, 50)
    )
    passage = generate_text(rng, 120)
    parts = [
        at_threshold,
        at_threshold,
        below_threshold,
        below_threshold,
        passage.replace(" ", "\n "),
        apply_random_edits(rng, passage, 1),
    ]
    rows = [
        *enumerate(f"start{n} {part} end{n}\n" for n, part in enumerate(parts)),
        *make_edge_case_rows(),
    ]
    expected = flag_repeated_words(rows, 51)
    actual = {
        row.text: row
        for row in collect_and_check(
            remove_duplicate_substrings(documents(spark, rows), min_words=51), rows
        )
    }
    for row in actual.values():
        repeated_positions = expected[row.doc_id, row.text]
        assert [pos for span in row.passages for pos in range(*span)] == sorted(
            repeated_positions
        )
        assert split_words(row.clean_text) == [
            word
            for pos, word in enumerate(split_words(row.text))
            if pos not in repeated_positions
        ]
    assert (actual[rows[0][1]].repeats, actual[rows[0][1]].clean_text) == (
        [],
        "start0 end0\n",
    )
