"""Test the distributed Katz backoff model against an in-memory reference implementation."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest

from beaconry.llm.katz import KatzModel, compute_good_turing_discounts
from beaconry.llm.katz_tables import TEXT_BEGIN, TEXT_END, build_model_tables
from tests.llm.corpus import (
    PASSTHROUGH_COLUMNS,
    Rows,
    documents,
    split_lowercase_words,
    make_edge_case_rows,
)

BEGIN = TEXT_BEGIN
END = TEXT_END
NEVER_SEEN = " never seen"


def extract_ngrams(text: str | None, order: int) -> list[tuple[str, ...]]:
    tokens = [BEGIN] * (order - 1) + split_lowercase_words(text) + [END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceKatzModel:
    def __init__(self, rows: Rows, order: int):
        highest_order_ngrams = (
            ngram for _, text in rows for ngram in extract_ngrams(text, order)
        )
        counts = Counter(
            ngram[start:] for ngram in highest_order_ngrams for start in range(order)
        )
        self.after = defaultdict(dict)
        for ngram, count in counts.items():
            self.after[ngram[:-1]][ngram[-1]] = count
        count_histograms = [
            Counter(count for ngram, count in counts.items() if len(ngram) == n + 1)
            for n in range(order)
        ]
        self.savings = [
            compute_good_turing_discounts(histogram, 5)
            for histogram in count_histograms
        ]
        self.seen, self.alpha = cache(self.seen), cache(self.alpha)

    def seen(self, context: tuple) -> dict[str, float]:
        counts = self.after[context]
        discounted = {
            word: count - self.savings[len(context)][min(count, 6)]
            for word, count in counts.items()
        }
        total = sum(counts.values()) + (discounted == counts)
        return {word: count / total for word, count in discounted.items()}

    def alpha(self, context: tuple) -> float:
        seen_probs = self.seen(context)
        return (1 - sum(seen_probs.values())) / (
            1
            - sum(self.probability(context[1:], word) for word in seen_probs if context)
        )

    def probability(self, context: tuple, word: str) -> float:
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.alpha(context) * (
            self.probability(context[1:], word) if context else 1
        )


def generate_zipf_rows(rng: random.Random, doc_ids: range) -> Rows:
    return [
        (
            doc_id,
            " ".join(
                f"W{int(rng.paretovariate(0.5))}" for _ in range(rng.randint(0, 80))
            ),
        )
        for doc_id in doc_ids
    ]


def test_good_turing_discounts_match_hand_computed_values():
    # The Katz cutoff correction is 3 * 10 / 100, and the Good-Turing ratios are 2 * 30 / 100 and 3 * 10 / (2 * 30).
    assert compute_good_turing_discounts({1: 100, 2: 30, 3: 10}, 2) == pytest.approx(
        [0, 1 - 0.3 / 0.7, 2 * (1 - 0.2 / 0.7), 0]
    )
    assert (
        compute_good_turing_discounts({1: 5}, 2)
        == compute_good_turing_discounts({}, 2)
        == [0, 0, 0, 0]
    )


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_model(spark, tmp_path, order):
    rng = random.Random(order)
    training_rows = [
        *generate_zipf_rows(rng, range(200)),
        *[(500, "always together")] * 9,
        *make_edge_case_rows()[:9],
    ]
    rows = [
        *training_rows,
        *generate_zipf_rows(rng, range(200, 260)),
        (501, "always apart"),
        *make_edge_case_rows()[9:],
    ]
    reference = ReferenceKatzModel(training_rows, order)
    unigram_counts = reference.after[()]
    for context in [
        ("w1", "w2"),
        ("w1", NEVER_SEEN),
        (BEGIN, BEGIN),
        (BEGIN, "always"),
    ]:
        total = sum(
            reference.probability(context[3 - order :], word)
            for word in [*unigram_counts, NEVER_SEEN]
        )
        assert total == pytest.approx(1)

    KatzModel.fit(documents(spark, training_rows), str(tmp_path), order)
    model = KatzModel.load(spark, str(tmp_path))
    assert (model.n_tokens, model.n_words) == (
        sum(unigram_counts.values()),
        len(unigram_counts),
    )

    def compute_expected_scores(doc_id: int | None, text: str | None) -> tuple:
        ngrams = extract_ngrams(text, order)
        counts = [unigram_counts.get(ngram[-1], 0) for ngram in ngrams]
        unigram_score = sum(
            log10((count + 1) / (model.n_tokens + model.n_words + 1))
            for count in counts
        )
        score = sum(
            log10(reference.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        return doc_id, len(ngrams), sum(map(bool, counts)), unigram_score, score

    def sort_and_flatten(results) -> list:
        sorted_rows = sorted(
            (-1 if doc_id is None else doc_id, *rest) for doc_id, *rest in results
        )
        return [value for row in sorted_rows for value in row]

    actual = model.score(
        documents(spark, rows, [*PASSTHROUGH_COLUMNS, "score"])
    ).collect()
    assert sort_and_flatten(actual) == pytest.approx(
        sort_and_flatten(compute_expected_scores(*row) for row in rows), rel=1e-9
    )


def test_model_tables_match_reference_model(spark, tmp_path):
    rows = [
        *generate_zipf_rows(random.Random(5), range(100)),
        *make_edge_case_rows()[:9],
    ]
    reference = ReferenceKatzModel(rows, 3)
    docs = documents(spark, rows, [*PASSTHROUGH_COLUMNS, "spelling"])
    ngrams, contexts = build_model_tables(
        KatzModel.fit(docs, str(tmp_path), order=3), docs
    )

    actual = sorted((tuple(context), *rest) for context, *rest in ngrams.collect())
    expected = sorted(
        (context, *entry)
        for context, counts in reference.after.items()
        for entry in counts.items()
    )
    assert [row[:3] for row in actual] == expected
    assert [10 ** row[3] for row in actual] == pytest.approx(
        [reference.probability(*row[:2]) for row in expected]
    )
    backoff_weights = {
        tuple(context): 10**log_backoff for context, log_backoff in contexts.collect()
    }
    assert backoff_weights == pytest.approx(
        {context: reference.alpha(context) for context in list(reference.after)}
    )


def test_words_missing_from_input_documents_are_null(spark, tmp_path):
    model = KatzModel.fit(documents(spark, [(1, "a a a b b")]), str(tmp_path), order=1)
    ngrams = build_model_tables(model, documents(spark, [(2, "A c")])).ngrams
    assert dict(ngrams.select("count", "word").collect()) == {3: "a", 2: None, 1: END}


def test_empty_input(spark, tmp_path):
    model = KatzModel.fit(documents(spark, []), str(tmp_path))
    assert [
        table.count() for table in build_model_tables(model, documents(spark, []))
    ] == [0, 0]
    assert model.score(documents(spark, [])).collect() == []
    assert list(map(tuple, model.score(documents(spark, [(1, "a b")])).collect())) == [
        (1, 3, 0, 0, 0)
    ]
