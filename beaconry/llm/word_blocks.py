"""Encode a corpus as blocks of word IDs using a sharded vocabulary of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from beaconry.llm.bundles import (
    BUNDLE_SCHEMA,
    arrivals,
    unpack_rows,
    distinct,
    gather_bundles,
    pack,
    reduce_by_key,
    scatter_bundles,
    assign_shards,
)
from beaconry.llm.documents import text
from beaconry.llm.hashing import hash_words
from beaconry.llm.shard_tables import (
    LookupRequests,
    lookup_sharded_values,
    values_in_shard_order,
)
from beaconry.llm.tasks import Batches, map_batches, split_text_batches
from beaconry.storage.scratch import Stage

# IDs below FIRST_WORD are reserved. NO_WORD pads the keys of short n-grams, and BEGIN marks the start of a document.
NO_WORD, BEGIN, UNKNOWN, FIRST_WORD = range(4)
END_HASH = 0


def build_hashed_blocks(docs: DataFrame, stage_output: Stage) -> LookupRequests:
    """Split a corpus into blocks of a few megabytes of text, each with ``documents``, ``words`` and ``tokens``.

    Tokens are indices into ``words``, the block's distinct word hashes. An end token is appended to each document.
    """
    texts = docs.select(col("doc_id").cast("long"), text().alias("text"))
    schema = "task long, number long, n_tokens long, documents binary, words binary, tokens binary"
    blocks = stage_output(map_batches(texts, _hash_blocks, schema))
    stats = blocks.selectExpr(
        "max(task) + 1", "max(number) + 1", "sum(n_tokens)"
    ).first()
    n_tasks, max_blocks_per_task, n_tokens = (value or 0 for value in stats)
    blocks_df = blocks.selectExpr(
        f"number * {n_tasks} + task AS destination", "documents", "words", "tokens"
    )
    return LookupRequests(blocks_df, n_tasks * max_blocks_per_task, n_tokens)


def build_vocabulary(blocks: LookupRequests, n_shards: int) -> DataFrame:
    """Build a sharded table mapping word hashes to IDs. Frequent words get small IDs, which pack more compactly."""

    def emit_word_counts(batches: Batches) -> Iterator[np.ndarray]:
        for _, words, (tokens,) in unpack_rows(batches):
            yield np.vstack(
                [assign_shards(words, n_shards), words, np.bincount(tokens)]
            )

    def assign_word_ids(batches: Batches) -> Iterator[tuple]:
        for shard, (_, words, counts) in arrivals(batches):
            (words,), inverse_indices = distinct(words[None])
            ranked = words[
                np.lexsort([words, -reduce_by_key(np.add, inverse_indices, counts)])
            ]
            yield [shard], [
                pack(
                    np.stack(
                        [ranked, FIRST_WORD + shard + n_shards * np.arange(len(ranked))]
                    )
                )
            ]

    return map_batches(
        gather_bundles(
            scatter_bundles(blocks.rows.drop("documents"), emit_word_counts, n_shards)
        ),
        assign_word_ids,
        BUNDLE_SCHEMA,
    )


def encode_blocks(
    blocks: LookupRequests,
    vocabulary: DataFrame,
    n_shards: int,
    stage_temp: Stage,
    stage_output: Stage,
) -> LookupRequests:
    """Return blocks containing only their ``documents`` and their ``tokens`` encoded as word IDs."""
    requests = LookupRequests(
        blocks.rows.select("destination", "words"), blocks.destinations, blocks.records
    )
    responses = stage_temp(
        lookup_sharded_values(vocabulary, n_shards, 1, requests, lambda words: words)
    )

    def encode_tokens(batches: Batches) -> Iterator[tuple]:
        for block_id, documents, tokens, lookup_results in arrivals(batches, inputs=3):
            word_ids = np.maximum(values_in_shard_order(lookup_results)[0], UNKNOWN)
            yield [block_id], [pack(documents)], [pack(word_ids[tokens])]

    bundles = gather_bundles(
        blocks.rows.select("destination", "documents"),
        blocks.rows.select("destination", "tokens"),
        responses,
    )
    encoded_df = stage_output(
        map_batches(
            bundles, encode_tokens, "destination long, documents binary, tokens binary"
        )
    )
    return LookupRequests(encoded_df, blocks.destinations, blocks.records)


def document_ids(documents: np.ndarray) -> pa.Array:
    return pa.array(documents[0], mask=documents[1].astype(bool))


def document_lengths(documents: np.ndarray) -> np.ndarray:
    return documents[2]


def _hash_blocks(batches: Batches) -> Iterator[zip]:
    for block_index, batch in enumerate(split_text_batches(batches)):
        hashes, offsets = hash_words(pc.ascii_lower(batch["text"]))
        words, tokens = distinct(
            np.insert(hashes, offsets[1:], END_HASH).view(np.int64)[None]
        )
        # Sort words by shard so lookup responses can be matched by position, without their keys.
        order = np.argsort(assign_shards(words, 2**32))
        ids = batch["doc_id"]
        documents = np.stack(
            [
                ids.fill_null(0).to_numpy(),
                np.asarray(ids.is_null()),
                np.diff(offsets) + 1,
            ]
        )
        bundles = map(
            pack, (documents, words[:, order], np.argsort(order)[tokens][None])
        )
        yield zip([TaskContext.get().partitionId(), block_index, len(tokens), *bundles])
