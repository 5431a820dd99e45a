"""Tests for range joins and regex joins."""

from __future__ import annotations

import re

from beaconry.operators.matching import match_first_pattern, match_first_range
from tests.support import table, to_sorted_tuples


def test_range_join_returns_first_match_with_inclusive_bounds(spark):
    ranges = [(1, 70_000, 10), (2, 16_000, 16_384), (3, 0, 50_000), (4, 16_384, 16_384)]
    addresses_df = table(
        spark,
        "address bigint",
        [(n,) for n in (0, 15_999, 16_000, 16_384, 16_385, 50_000, 50_001, None)],
    )
    matched_df = match_first_range(
        addresses_df,
        "address",
        table(spark, "n int, lower_limit bigint, upper_limit bigint", ranges),
        "block",
    )
    assert to_sorted_tuples(matched_df.select("address", "block.n")) == [
        (0, 3),
        (15_999, 3),
        (16_000, 2),
        (16_384, 2),
        (16_385, 3),
        (50_000, 3),
    ]


def test_literal_prefix_pruning_does_not_drop_matches(spark):
    patterns = [
        r"D\-\d{4}",
        "AB?C",
        "EF*G",
        "HI{0,1}J",
        "K+L",
        "M|N",
        "O(P|Q)R",
        "S(T)|U",
        r"V\(|W\)",
        "X[(]|Y[)]",
        "Z((A)|B)|9",
        "(?i)lower",
        r"D\-?[A-Z]+",
        "LONGER",
        "",
        ".*Q",
    ]
    texts = [
        "D-1234",
        "D-12345",
        "AC",
        "EG",
        "HJ",
        "KKL",
        "N",
        "OQR",
        "U",
        "W)",
        "Y)",
        "9",
        "LOWER",
        "DKA",
        "D-KA",
        "LONGER",
        "LONG",
        "",
        "D-Q",
        "xQ",
        "D-1234\n",
    ]
    rules_df = table(spark, "n int, regex string", [(-1, "D-("), *enumerate(patterns)])
    matched_df = match_first_pattern(
        table(spark, "text string", [(text,) for text in [*texts, None]]),
        "text",
        rules_df,
        "rule",
    )
    expected = {
        text: i
        for i, pattern in reversed(list(enumerate(patterns)))
        for text in texts
        if re.fullmatch(pattern, text)
    }
    assert dict(to_sorted_tuples(matched_df.select("text", "rule.n"))) == expected
