"""An n-gram language model with Katz backoff (Katz, 1987), with distributed training and scoring.

A word w observed after a context h has probability c*(hw) / c(h), where c* is its Good-Turing
discounted count. Any other word has alpha(h) * P(w | h'), where h' is h without its oldest word and alpha(h)
normalizes the distribution for h. The leftover probability mass of the empty context goes to the unknown word.

No n-gram is pruned. The model is three hash-partitioned Parquet tables, none of which is ever broadcast:

- ``vocabulary``: word hash -> word ID
- ``ngrams``: word IDs -> count
- ``contexts``: word IDs -> total count, log10 alpha

A key has ``order`` word IDs. Lower-order n-grams are left-padded with ``NO_WORD``, and contexts also have
``NO_WORD`` in the last position.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from itertools import accumulate, islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from beaconry.llm import word_blocks
from beaconry.llm.bundles import (
    BUNDLE_SCHEMA,
    arrivals,
    unpack_rows,
    distinct,
    gather_bundles,
    pack,
    reduce_by_key,
    scatter_bundles,
    choose_shard_count,
    assign_shards,
)
from beaconry.llm.shard_tables import (
    LookupRequests,
    values_in_key_order,
    lookup_sharded_values,
)
from beaconry.llm.tasks import Batches, map_batches
from beaconry.llm.word_blocks import BEGIN, NO_WORD, document_ids, document_lengths
from beaconry.storage.files import Folder
from beaconry.storage.scratch import (
    STAGING_OPTIONS,
    Stage,
    use_low_resource_settings,
    stage,
    staging_area,
)

SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)
SUMMARY_FILE = "model.json"

# A block's distinct keys for one n-gram order, and the inverse index mapping each token to its key.
Level = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored in ``folder``. ``savings[n][c]`` is the discount subtracted from n-gram count c."""

    folder: str
    order: int
    shards: int
    n_tokens: int
    n_words: int
    savings: list[list[float]]

    @classmethod
    def fit(
        cls, docs: DataFrame, folder: str, order: int = 2, max_discounted: int = 5
    ) -> KatzModel:
        """Train on all rows, including duplicates, and save the model to a new folder.

        Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
        A null or empty text yields only that token. Counts above ``max_discounted`` are not discounted.
        """
        if order < 1:
            raise ValueError("order must be positive")
        spark = docs.sparkSession
        with staging_area(spark) as materialize:
            with staging_area(spark) as materialize_temp:
                hashed = word_blocks.build_hashed_blocks(docs, materialize_temp)
                shards = choose_shard_count(spark, hashed.records * max(order - 1, 1))
                vocabulary = _write_bundle_table(
                    word_blocks.build_vocabulary(hashed, shards), folder, "vocabulary"
                )
                blocks = word_blocks.encode_blocks(
                    hashed, vocabulary, shards, materialize_temp, materialize
                )
            ngrams = _write_bundle_table(
                _count_ngrams(blocks, order, shards), folder, "ngrams"
            )

        histograms = _compute_counts_of_counts(ngrams, order, max_discounted)
        discounts = [
            compute_good_turing_discounts(histogram, max_discounted)
            for histogram in histograms
        ]
        model = cls(
            folder,
            order,
            shards,
            hashed.records,
            sum(histograms[1].values()),
            discounts,
        )
        with staging_area(spark) as materialize:
            n_ngrams = sum(sum(histogram.values()) for histogram in histograms)
            _write_bundle_table(
                model._backoff_weights(
                    LookupRequests(ngrams, shards, n_ngrams), materialize
                ),
                folder,
                "contexts",
            )
        Folder(spark, folder).publish_text(SUMMARY_FILE, json.dumps(asdict(model)))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        return cls(
            **{
                **json.loads(Folder(spark, folder).read_text(SUMMARY_FILE)),
                "folder": folder,
            }
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, in-vocabulary count ``n_known`` and log10 probability ``score``.

        ``unigram_score`` is a baseline from a unigram model with add-one smoothing. Null and empty texts are scored
        on their end token, and long texts are not truncated. IDs may be null or duplicated; other columns are dropped.
        A model trained on an empty corpus contains only the unknown word and scores everything 0.
        """
        spark = docs.sparkSession
        with staging_area(spark) as materialize:
            with staging_area(spark) as materialize_temp:
                hashed = word_blocks.build_hashed_blocks(docs, materialize_temp)
                vocabulary = _read_bundle_table(spark, self.folder, "vocabulary")
                blocks = word_blocks.encode_blocks(
                    hashed, vocabulary, self.shards, materialize_temp, materialize
                )

            def lookup_values(
                table: str, n_values: int, key_fn: Callable[..., np.ndarray]
            ) -> DataFrame:
                return materialize(
                    lookup_sharded_values(
                        _read_bundle_table(spark, self.folder, table),
                        self.shards,
                        n_values,
                        blocks,
                        key_fn,
                    )
                )

            def extract_ngram_keys(*block: np.ndarray) -> np.ndarray:
                return np.hstack([keys for keys, _ in _iter_ngrams(self.order, *block)])

            def extract_context_keys(
                documents: np.ndarray, tokens: np.ndarray
            ) -> np.ndarray:
                levels = _iter_contexts(
                    self.order, documents, _iter_ngrams(self.order, documents, tokens)
                )
                return np.hstack([keys for keys, _ in levels])

            parts = [
                blocks.rows.select("destination", part)
                for part in ("documents", "tokens")
            ]
            joined = gather_bundles(
                *parts,
                lookup_values("ngrams", 1, extract_ngram_keys),
                lookup_values("contexts", 2, extract_context_keys),
            )
            return stage(map_batches(joined, self._score_blocks, SCORE_SCHEMA))

    def _score_blocks(self, batches: Batches) -> Iterator[tuple]:
        for _, *block in arrivals(batches, inputs=4):
            yield self._score_block(*block)

    def _score_block(
        self, documents: np.ndarray, tokens: np.ndarray, *lookup_results: np.ndarray
    ) -> tuple:
        levels = list(_iter_ngrams(self.order, documents, tokens))
        ngrams, ngram_indices = _joined(levels)
        contexts, context_indices = _joined(
            _iter_contexts(self.order, documents, levels)
        )
        (counts,) = values_in_key_order(lookup_results[0], ngrams, self.shards)
        totals, log_alphas = values_in_key_order(
            lookup_results[1], contexts, self.shards
        )
        log_counts = np.log10(
            np.where(counts > 0, counts - self._saved(ngrams, counts), 1)
        )
        log_totals = np.log10(np.maximum(totals, 1))

        def log_probability(n: int, positions: np.ndarray) -> np.ndarray:
            if n == 0:
                return np.zeros(len(positions))
            ngram = ngram_indices[n - 1][positions]
            context = context_indices[n - 1][positions]
            result = log_counts[ngram] - log_totals[context]
            unseen = counts[ngram] == 0
            result[unseen] = log_alphas.view(np.float64)[
                context[unseen]
            ] + log_probability(n - 1, positions[unseen])
            return result

        word_counts = counts[ngram_indices[0]]
        lengths = document_lengths(documents)
        per_token = (
            np.minimum(word_counts, 1),
            np.log10((word_counts + 1) / (self.n_tokens + self.n_words + 1)),
            log_probability(self.order, np.arange(len(word_counts))),
        )
        sums = (
            np.add.reduceat(values, np.cumsum(lengths) - lengths)
            for values in per_token
        )
        return document_ids(documents), lengths, *sums

    def _saved(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        discounts = np.array(self.savings)
        return discounts[
            (ngrams != NO_WORD).sum(axis=0), np.minimum(counts, discounts.shape[1] - 1)
        ]

    def _backoff_weights(self, ngrams: LookupRequests, materialize: Stage) -> DataFrame:
        """Compute alpha(h): the leftover probability mass of h divided by the mass h' gives to words unseen after h."""

        def compute_partial_sums(batches: Batches) -> Iterator[np.ndarray]:
            for keys, (counts,), (backoff_counts,) in self._with_shorter(batches):
                contexts, inverse = distinct(_as_context(keys))
                terms = (
                    counts,
                    self._saved(keys, counts),
                    backoff_counts
                    - self._saved(_drop_oldest_word(keys), backoff_counts),
                )
                sums = [
                    reduce_by_key(np.add, inverse, term).view(np.int64)
                    for term in terms
                ]
                yield np.vstack([assign_shards(contexts, self.shards), contexts, *sums])

        def merge_partial_sums(batches: Batches) -> Iterator[tuple]:
            for shard, records in arrivals(batches):
                contexts, inverse = distinct(records[1:-3])
                discounts, seen_backoff_counts = (
                    reduce_by_key(np.add, inverse, row.view(np.float64))
                    for row in records[-2:]
                )
                # A context with no discounted counts would leave no mass for unseen words, so add a pseudocount.
                pseudocount = discounts == 0
                totals = reduce_by_key(np.add, inverse, records[-3]) + pseudocount
                yield [shard], [
                    pack(
                        np.vstack(
                            [
                                contexts,
                                totals,
                                np.stack(
                                    [discounts + pseudocount, seen_backoff_counts]
                                ).view(np.int64),
                            ]
                        )
                    )
                ]

        def compute_weights(batches: Batches) -> Iterator[tuple]:
            for (
                keys,
                (totals, discounts, seen_backoff_counts),
                (backoff_totals, _, _),
            ) in self._with_shorter(batches):
                alphas = (
                    discounts.view(np.float64)
                    / totals
                    / (1 - seen_backoff_counts.view(np.float64) / backoff_totals)
                )
                bundle = pack(
                    np.vstack([keys, totals, np.log10(alphas).view(np.int64)])
                )
                yield assign_shards(keys[:, :1], self.shards), [bundle]

        partial_sums = scatter_bundles(
            self._ask_for_shorter(ngrams, 1), compute_partial_sums, self.shards
        )
        sums = LookupRequests(
            materialize(
                map_batches(
                    gather_bundles(partial_sums), merge_partial_sums, BUNDLE_SCHEMA
                )
            ),
            self.shards,
            ngrams.records,
        )
        return map_batches(
            self._ask_for_shorter(sums, 3), compute_weights, BUNDLE_SCHEMA
        )

    def _ask_for_shorter(self, table: LookupRequests, n_values: int) -> DataFrame:
        """Self-join each key to its backoff key (oldest word dropped). Read the result with :meth:`_with_shorter`."""
        lookup_results = lookup_sharded_values(
            table.rows,
            self.shards,
            n_values,
            table,
            lambda records: distinct(_drop_oldest_word(records[: self.order]))[0],
        )
        return gather_bundles(table.rows, lookup_results)

    def _with_shorter(
        self, batches: Batches
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for _, records, lookup_results in arrivals(batches, inputs=2):
            keys, values = np.split(records, [self.order])
            backoff_keys, inverse = distinct(_drop_oldest_word(keys))
            yield keys, values, values_in_key_order(
                lookup_results, backoff_keys, self.shards
            ).take(inverse, axis=1)


def compute_good_turing_discounts(
    histogram: Mapping[int, int], max_discounted: int
) -> list[float]:
    """Return the Katz discount to subtract from each count up to ``max_discounted + 1``, given the counts of counts.

    A count is not discounted if the histogram is too sparse or irregular to give a ratio between 0 and 1.
    """
    discounts = [0.0] * (max_discounted + 2)
    cutoff_mass = (max_discounted + 1) * histogram.get(max_discounted + 1, 0)
    if histogram.get(1, 0) > cutoff_mass:
        correction = cutoff_mass / histogram[1]
        for count in histogram.keys() & range(1, max_discounted + 1):
            good_turing_ratio = (
                (count + 1) * histogram.get(count + 1, 0) / (count * histogram[count])
            )
            if 0 < (ratio := (good_turing_ratio - correction) / (1 - correction)) < 1:
                discounts[count] = count * (1 - ratio)
    return discounts


def _count_ngrams(blocks: LookupRequests, order: int, shards: int) -> DataFrame:
    def compute_partial_counts(batches: Batches) -> Iterator[np.ndarray]:
        for _, *block in unpack_rows(batches):
            keys, indices = _joined(_iter_ngrams(order, *block))
            yield np.vstack(
                [
                    assign_shards(keys, shards),
                    keys,
                    np.bincount(np.concatenate(indices)),
                ]
            )

    def merge_partial_counts(batches: Batches) -> Iterator[tuple]:
        for shard, records in arrivals(batches):
            keys, inverse = distinct(records[1:-1])
            yield [shard], [
                pack(np.vstack([keys, reduce_by_key(np.add, inverse, records[-1])]))
            ]

    return map_batches(
        gather_bundles(scatter_bundles(blocks.rows, compute_partial_counts, shards)),
        merge_partial_counts,
        BUNDLE_SCHEMA,
    )


def _compute_counts_of_counts(
    ngrams: DataFrame, order: int, max_discounted: int
) -> list[dict[int, int]]:
    """Return a histogram of n-gram counts for each order. Counts above ``max_discounted + 1`` share one bucket."""
    overflow_bucket = max_discounted + 2

    def compute_histograms(batches: Batches) -> Iterator[tuple]:
        for _, records in unpack_rows(batches):
            buckets, inverse = distinct(
                np.stack(
                    [
                        (records[:-1] != NO_WORD).sum(axis=0),
                        np.minimum(records[-1], overflow_bucket),
                    ]
                )
            )
            yield *buckets, np.bincount(inverse)

    rows = (
        map_batches(ngrams, compute_histograms, "n long, seen long, ngrams long")
        .groupBy("n", "seen")
        .sum("ngrams")
        .collect()
    )
    return [
        {count: total for n, count, total in rows if n == length}
        for length in range(order + 1)
    ]


def _iter_ngrams(
    order: int, documents: np.ndarray, tokens: np.ndarray
) -> Iterator[Level]:
    """Yield a block's n-grams for each order, from lowest to highest."""
    lengths = document_lengths(documents)
    words = tokens
    for n in range(1, order + 1):
        keys, inverse = distinct(words)
        yield np.pad(keys, [(order - n, 0), (0, 0)], constant_values=NO_WORD), inverse
        if n < order:
            words = np.vstack([np.roll(words[0], 1), words])
            words[0, np.cumsum(lengths) - lengths] = BEGIN


def _iter_contexts(
    order: int, documents: np.ndarray, ngrams: Iterable[Level]
) -> Iterator[Level]:
    """Yield a block's contexts for each order: the previous token's (n-1)-gram, or the start-of-text context."""
    lengths = document_lengths(documents)
    yield np.full((order, 1), NO_WORD), np.zeros(lengths.sum(), np.int64)
    for keys, inverse in islice(ngrams, order - 1):
        context_indices = np.roll(inverse, 1)
        context_indices[np.cumsum(lengths) - lengths] = keys.shape[1]
        start_context = np.where(keys[:, :1] == NO_WORD, NO_WORD, BEGIN)
        yield np.roll(np.hstack([keys, start_context]), -1, axis=0), context_indices


def _joined(levels: Iterable[Level]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Concatenate the keys of all levels and offset each level's inverse index to match."""
    keys, indices = zip(*levels)
    offsets = accumulate((part.shape[1] for part in keys), initial=0)
    return np.hstack(keys), [
        inverse + offset for inverse, offset in zip(indices, offsets)
    ]


def _as_context(ngrams: np.ndarray) -> np.ndarray:
    return np.vstack([ngrams[:-1], np.full(ngrams.shape[1], NO_WORD)])


def _drop_oldest_word(keys: np.ndarray) -> np.ndarray:
    """Return the backoff keys, with the oldest word of each key replaced by ``NO_WORD``."""
    backoff_keys = np.full_like(keys, NO_WORD)
    backoff_keys[1:] = np.where(keys[:-1] != NO_WORD, keys[1:], NO_WORD)
    return backoff_keys


def _write_bundle_table(table: DataFrame, folder: str, name: str) -> DataFrame:
    with use_low_resource_settings(table.sparkSession):
        table.write.options(**STAGING_OPTIONS).parquet(f"{folder}/{name}")
    return _read_bundle_table(table.sparkSession, folder, name)


def _read_bundle_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(BUNDLE_SCHEMA).parquet(f"{folder}/{name}")
