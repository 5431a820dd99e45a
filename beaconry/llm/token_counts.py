"""Count tokens, caching the counts by text digest so that each text is encoded only once across runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, unhex

from beaconry.llm.documents import (
    join_results,
    hint_hash_join,
    select_keyed_texts,
    text,
)
from beaconry.llm.tasks import Batches, map_batches, split_text_batches
from beaconry.llm.tokenizing import Tokenizer
from beaconry.operators.relational import aggregate
from beaconry.storage.files import Folder
from beaconry.storage.scratch import use_low_resource_settings, staging_area

CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    normalise: Callable[[Column], Column] = lambda content: content,
) -> DataFrame:
    """Add ``n_tokens``, and append the counts for cache misses to the Parquet table in ``cache_dir``.

    The table is keyed by the SHA-256 of the normalised text and partitioned by the tokenizer's version
    digest. The normalised text is also what gets encoded, so runs with different ``normalise`` functions
    can share a cache. By default, the only normalisation is treating null as an empty string, which has
    no tokens; anything more would change the counts.

    Texts are never truncated. Duplicate texts are encoded once and share the resulting count.
    """
    spark = docs.sparkSession
    path = Folder(spark, cache_dir).make(f"tokenizer={tokenizer.digest}")
    digest = unhex(sha2(normalise(text()), 256))
    texts = select_keyed_texts(docs)
    with staging_area(spark) as materialize:
        distinct_digests = aggregate(
            texts.select("doc", digest.alias("digest")), ["digest"], "min(doc) AS doc"
        )
        cache_misses = materialize(
            distinct_digests.join(_read_cached_counts(spark, path), "digest", "anti")
        )
        if not cache_misses.isEmpty():
            # Join on the document key rather than the digest to avoid skew from heavily duplicated texts.
            uncached_texts = texts.join(hint_hash_join(cache_misses), "doc").select(
                "digest", normalise(col("text")).alias("text")
            )
            counts = map_batches(
                uncached_texts,
                partial(_count_batch_tokens, tokenizer),
                CACHE_SCHEMA,
                holds=tokenizer,
            )
            with use_low_resource_settings(spark):
                counts.write.mode("append").parquet(path)
    return join_results(
        docs,
        _read_cached_counts(spark, path),
        lambda result: {"n_tokens": result["n_tokens"]},
        key=digest,
    )


def _read_cached_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the cache and deduplicate by digest, since concurrent runs may have appended the same one."""
    return aggregate(
        spark.read.schema(CACHE_SCHEMA).parquet(path),
        ["digest"],
        "max(n_tokens) AS n_tokens",
    )


def _count_batch_tokens(tokenizer: Tokenizer, batches: Batches) -> Iterator[tuple]:
    for batch in split_text_batches(batches):
        digests = pc.unique(batch["digest"])
        _, offsets = tokenizer.encoder()(
            batch["text"].take(pc.index_in(digests, batch["digest"]))
        )
        yield digests, np.diff(offsets)
