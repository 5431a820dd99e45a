"""Test quality metrics against a pure-Python reference, and each rule against an example document."""

from __future__ import annotations

import random
import re
from collections import Counter

from beaconry.llm.quality import Threshold, drop_low_quality, evaluate_quality
from tests.llm.corpus import (
    PASSTHROUGH_COLUMNS,
    collect_and_check,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    split_words,
)


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng = random.Random(10)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "#😀\t"], k=rng.randrange(70)))
        for _ in range(150)
    ]
    rows = [
        *enumerate([*random_texts, "x " * 5, "x " * 6, "again and " * 20_000]),
        *make_edge_case_rows(),
    ]
    for row in collect_and_check(
        evaluate_quality(
            documents(spark, rows, [*PASSTHROUGH_COLUMNS, "kept", "n_words"])
        ),
        rows,
    ):
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == reference_counts(row.text)
        assert row.kept == (not row.failed)


def test_each_rule_flags_expected_documents(spark):
    rng = random.Random(11)
    phrase = generate_text(rng, 5)
    cases = [
        (generate_text(rng, 10), []),
        (generate_text(rng, 9), ["words"]),
        (None, ["words"]),
        (f"{phrase} {generate_text(rng, 40)} {phrase}", []),
        (f"{phrase} {generate_text(rng, 39)} {phrase}", ["repeated_word_share"]),
        (f"{generate_text(rng, 60)} {'long' * 200}", ["word_length"]),
        (f"{generate_text(rng, 20)}###", ["symbols_per_word"]),
        (generate_text(rng, 20).upper(), ["capital_share"]),
        (" ".join(f"item{n}" for n in range(50)), ["stop_word_share"]),
        (
            "".join(f"{generate_text(rng, 30 * (n == 0))}\nHome\n" for n in range(5)),
            ["repeated_line_share"],
        ),
        ("\n".join(f"link{n}" for n in range(20)), ["words_per_line"]),
        (" ".join(f"{'junk' * 10}{n}" for n in range(12)), ["word_length"]),
        (
            " ".join(f"{'junk' * 10}{n}" for n in range(49)),
            ["word_length", "stop_word_share"],
        ),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    assert [
        row.failed for row in evaluate_quality(docs).orderBy("doc_id").collect()
    ] == [failed for _, failed in cases]
    assert sorted(row.doc_id for row in drop_low_quality(docs).collect()) == [0, 3]
    assert drop_low_quality(docs, [Threshold("words", high=9)]).count() == 2


def test_plan_has_no_shuffle_explode_or_python_udf(spark):
    result = evaluate_quality(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert not re.search("Exchange|Generate|Python|Arrow", get_executed_plan(result))
    assert evaluate_quality(documents(spark, [])).collect() == []
