"""Shared column expressions and join helpers for document operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from beaconry.operators.relational import unique_column_name, skew_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<id: bigint, text_hash: bigint>"


def text() -> Column:
    return coalesce(col("text"), lit(""))


def words_with_whitespace() -> Column:
    """Split the text into words with their leading whitespace. Any trailing whitespace becomes the last element."""
    return regexp_extract_all(
        text(), lit(rf"[\x20\x09-\x0D]*+{WORD_PATTERN}|[\x20\x09-\x0D]+"), 0
    )


def document_key() -> Column:
    """Build the key that identifies and orders documents. Using a struct keeps joins null-safe when the id is null."""
    return struct(
        col("doc_id").cast("bigint").alias("id"), xxhash64(text()).alias("text_hash")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key as ``doc`` and the ``text``, replacing null text with an empty string."""
    return docs.select(document_key().alias("doc"), text().alias("text"))


def join_results(
    df: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    key: Column | None = None,
) -> DataFrame:
    """Left join ``results`` onto ``df`` and set the columns returned by ``build_columns``.

    ``build_columns`` receives the result as a struct, which is null for unmatched rows. The first column of
    ``results`` is matched against the join ``key``, which defaults to the document key.
    """
    key_col = unique_column_name("key", df)
    result_col = unique_column_name("found", df)
    results = results.select(
        results[0].alias(key_col), struct(*results.columns[1:]).alias(result_col)
    )
    keyed = df.withColumn(key_col, document_key() if key is None else key)
    return (
        skew_join(keyed, results, [key_col])
        .withColumns(build_columns(col(result_col)))
        .drop(key_col, result_col)
    )


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for data that grows with the corpus, to avoid broadcasting it or sorting the texts."""
    return df.hint("shuffle_hash")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for each element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    items: Column, width: int, window_fn: Callable[[Column], Column]
) -> Column:
    """Apply ``window_fn`` to each sliding window of ``width`` elements in an array bound with :func:`bind`.

    The result is empty if the array is shorter than ``width``.
    """
    starts = when(
        size(items) >= width, sequence(lit(1), size(items) - width + 1)
    ).otherwise(array())
    return transform(starts, lambda start: window_fn(F.slice(items, start, width)))
