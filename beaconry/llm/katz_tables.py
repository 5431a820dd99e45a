"""Decode a stored language model into regular DataFrames that can be filtered, joined or exported.

The model itself stores word IDs in compressed bundles, which take a fraction of the space of individual rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    least,
    lit,
    log10,
    regexp_extract_all,
    size,
)

from beaconry.llm.bundles import BUNDLE_SCHEMA, unpack_rows
from beaconry.llm.documents import WORD_PATTERN, hint_hash_join, text
from beaconry.llm.hashing import hash_words
from beaconry.llm.katz import KatzModel
from beaconry.llm.tasks import Batches, map_batches, split_text_batches
from beaconry.llm.word_blocks import BEGIN, END_HASH, NO_WORD
from beaconry.operators.relational import aggregate, skew_join
from beaconry.storage.scratch import stage, staging_area

# These markers cannot collide with real words, which never contain a space.
TEXT_BEGIN = "<text begin>"
TEXT_END = "<text end>"


class ModelTables(NamedTuple):
    """Decoded model tables. In both, ``context`` lists the preceding words, oldest first. Logarithms are base 10.

    ``ngrams`` has each ``word`` observed after a context, with its ``count`` and ``log_probability``. ``contexts`` has
    the ``log_backoff`` added to an unseen word's log probability under the context without its oldest word.
    """

    ngrams: DataFrame
    contexts: DataFrame


def build_model_tables(model: KatzModel, docs: DataFrame) -> ModelTables:
    """Return all n-grams and contexts of a model, using ``docs`` to map its word hashes back to words.

    ``docs`` is usually the training corpus; words missing from it decode to null. Null, empty and duplicate
    texts and other columns do not affect the result. A model trained on an empty corpus gives empty tables.
    """
    spark = docs.sparkSession
    word_cols = [f"word_{i}" for i in range(model.order)]
    key_types = dict.fromkeys(word_cols, "long")
    context_expr = f"CAST(array({', '.join(word_cols[:-1])}) AS array<long>) AS before"
    counts = _unpack_model_table(
        spark, model, "ngrams", **key_types, count="long"
    ).selectExpr("*", context_expr)
    weights = _unpack_model_table(
        spark, model, "contexts", **key_types, total="long", log_backoff="double"
    ).selectExpr("*", context_expr)

    discounts = array(*map(lit, model.savings))[
        size(array_remove(array(*word_cols), NO_WORD))
    ]
    discounted_count = (
        col("count") - discounts[least("count", size(discounts) - 1).cast("int")]
    )
    ngrams = skew_join(
        counts, hint_hash_join(weights.select("before", "total")), ["before"], "inner"
    )
    ngrams = ngrams.select(
        *word_cols,
        "count",
        log10(discounted_count / col("total")).alias("log_probability"),
    )

    with staging_area(spark) as materialize:
        word_lookup = materialize(_spellings(model, docs))
        split_exprs = (
            "slice(words, 1, size(words) - 1) AS context",
            "element_at(words, -1) AS word",
        )
        return ModelTables(
            stage(
                _decode_words(ngrams, word_cols, word_lookup).selectExpr(
                    *split_exprs, "count", "log_probability"
                )
            ),
            stage(
                _decode_words(weights, word_cols[:-1], word_lookup).selectExpr(
                    "words AS context", "log_backoff"
                )
            ),
        )


def _unpack_model_table(
    spark: SparkSession, model: KatzModel, table: str, **column_types: str
) -> DataFrame:
    """Unpack a model table into one row per record. Each column is a ``long`` or a ``double``."""
    dtypes = [
        np.float64 if sql_type == "double" else np.int64
        for sql_type in column_types.values()
    ]

    def unpack_records(batches: Batches) -> Iterator[list[np.ndarray]]:
        return (
            [row.view(dtype) for row, dtype in zip(matrix, dtypes)]
            for _, matrix in unpack_rows(batches)
        )

    bundles = spark.read.schema(BUNDLE_SCHEMA).parquet(f"{model.folder}/{table}")
    return map_batches(
        bundles,
        unpack_records,
        ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items()),
    )


def _spellings(model: KatzModel, docs: DataFrame) -> DataFrame:
    """Build a lookup table from word ID (``number``) to word (``spelling``)."""

    def add_hashes(batches: Batches) -> Iterator[tuple]:
        for batch in split_text_batches(batches):
            words = pc.ascii_lower(batch["text"])
            yield hash_words(words)[0].view(np.int64), words

    words = docs.select(
        explode(regexp_extract_all(text(), lit(WORD_PATTERN), 0)).alias("text")
    ).distinct()
    words_by_hash = aggregate(
        map_batches(words, add_hashes, "hash long, word string"),
        ["hash"],
        "min(word) AS word",
    )
    vocabulary = _unpack_model_table(
        docs.sparkSession, model, "vocabulary", hash="long", number="long"
    )
    return vocabulary.join(hint_hash_join(words_by_hash), "hash", "left").selectExpr(
        "number", f"IF(hash = {END_HASH}, '{TEXT_END}', word) AS spelling"
    )


def _decode_words(
    df: DataFrame, word_cols: list[str], word_lookup: DataFrame
) -> DataFrame:
    """Replace the given word ID columns with a decoded ``words`` array."""
    df = df.selectExpr("*", "CAST(array() AS array<string>) AS words")
    for word_col in word_cols:
        word_expr = f"IF({word_col} = {BEGIN}, '{TEXT_BEGIN}', spelling)"
        df = skew_join(
            df, hint_hash_join(word_lookup.toDF(word_col, "spelling")), [word_col]
        ).selectExpr(
            f"* EXCEPT ({word_col}, spelling, words)",
            f"IF({word_col} = {NO_WORD}, words, array_append(words, {word_expr})) AS words",
        )
    return df
