"""Remove lines that are exact or near duplicates of an earlier line.

Near duplicates are found by a deletion-neighbourhood join (Bocek, Hunt and Stiller, "Fast Similarity
Search in Large Dictionaries", 2007). A variant of a line has a wildcard wherever a word was deleted, from
this line or from a longer match. Two lines are within k edits if and only if they share a variant with
k wildcards. Lines that share a variant differ only at its wildcards, so each line is paired with just
one earlier line per variant, which avoids an all-pairs comparison.

Exact duplicates are collapsed first. Lines that share no segment with any other line cannot have a
match, and are filtered out before variant generation (Li, Deng, Wang and Feng, "Pass-Join", 2011).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat_ws,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from beaconry.llm.bundles import (
    RECORDS_PER_SHARD,
    arrivals,
    distinct,
    gather_bundles,
    reduce_by_key,
    scatter_bundles,
    choose_shard_count,
    assign_shards,
)
from beaconry.llm.documents import (
    KEY_TYPE,
    join_results,
    bind,
    hint_hash_join,
    select_keyed_texts,
    text,
)
from beaconry.llm.hashing import HASH_MULTIPLIER, hash_columns, hash_words
from beaconry.llm.tasks import Batches, map_batches, split_text_batches
from beaconry.operators.relational import aggregate, skew_join, min_by_exprs
from beaconry.storage.scratch import Stage, stage, staging_area

WILDCARD_HASH = np.uint64(HASH_MULTIPLIER)
# A near duplicate needs at least seven unchanged words per edit.
SIMILARITY_THRESHOLD = 0.875

# Batches of hashed keys, with the rank of the line that each key came from.
Keys = Iterator[tuple[np.ndarray, np.ndarray]]


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Remove duplicate lines from ``text`` and count them in ``n_exact_lines`` and ``n_near_lines``.

    Lines are split on line feeds and ordered by document, then by position. A line is removed if any earlier line,
    kept or not, has the same words. It is also removed if it is within ``max_edits`` word insertions, deletions or
    substitutions of such a line, and unchanged / (unchanged + edited) words is at least ``similarity``. The same
    rule applies to lines of every length. A line of n words has roughly (2n) ** max_edits variants.

    Lines without words are always kept, so null and empty texts are returned unchanged. Lines are compared
    without truncation. Duplicate rows are treated as one document, and each keeps the same lines.
    """

    def build_output_columns(removal: Column) -> dict[str, Column]:
        counts = {
            f"n_{kind}_lines": coalesce(removal[kind], lit(0))
            for kind in ("exact", "near")
        }
        return {"text": _remaining_text(removal), **counts}

    return join_results(
        docs, _find_lines_to_remove(docs, max_edits, similarity), build_output_columns
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Remove duplicate lines from ``text`` like :func:`dedup_lines`, without adding the count columns."""
    return join_results(
        docs,
        _find_lines_to_remove(docs, max_edits, similarity),
        lambda removal: {"text": _remaining_text(removal)},
    )


def find_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``text`` of the ``originals`` that ``docs`` were derived from by removing lines.

    An original matches if it has the document's ID and contains all its lines. IDs that are null or shared
    by several different documents are ambiguous and produce no row. Duplicate originals are preserved.
    """
    line_hashes = transform(split(text(), "\n"), lambda line: xxhash64(line))
    versions = docs.select("doc_id", line_hashes.alias("lines")).distinct()
    unambiguous_docs = aggregate(
        versions, ["doc_id"], "count(*) AS n", "min(lines) AS lines"
    ).filter("n = 1")
    candidates = skew_join(
        originals.select("doc_id", "text"),
        hint_hash_join(unambiguous_docs),
        ["doc_id"],
        "inner",
    )
    return candidates.filter(F.size(array_except("lines", line_hashes)) == 0).select(
        "doc_id", "text"
    )


def _remaining_text(removal: Column) -> Column:
    def concat_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), removal["numbers"]
        )
        return concat_ws("\n", transform(remaining_indices, lambda i: lines[i]))

    return when(removal.isNull(), col("text")).otherwise(
        bind(split("text", "\n"), concat_remaining_lines)
    )


def _find_lines_to_remove(
    docs: DataFrame, max_edits: int, similarity: float
) -> DataFrame:
    """Return each affected ``doc`` with the line ``numbers`` to remove and ``exact`` and ``near`` duplicate counts."""
    if max_edits < 0 or not 0 < similarity <= 1:
        raise ValueError(
            "max_edits must not be negative, and similarity must lie in (0, 1]"
        )
    texts = select_keyed_texts(docs)
    with staging_area(docs.sparkSession) as materialize:
        schema = f"doc {KEY_TYPE}, number int, digest binary, stretches array<long>"
        lines = materialize(
            map_batches(texts, partial(_summarize_lines, max_edits), schema)
        )
        deduplicated = aggregate(
            lines,
            ["digest"],
            "count(*) AS copies",
            *min_by_exprs(["doc", "number", "stretches"]),
        )
        distinct_lines = materialize(
            deduplicated.orderBy("doc.id", "doc", "number").withColumn(
                "rank", monotonically_increasing_id()
            )
        )

        originals = distinct_lines.filter("copies > 1").selectExpr(
            "digest", "struct(doc, number) AS original"
        )
        exact = skew_join(lines, originals, ["digest"], "inner").filter(
            "struct(doc, number) <> original"
        )
        near = _find_near_duplicate_lines(
            texts,
            distinct_lines,
            max_edits,
            Fraction(similarity).limit_denominator(10**6),
            materialize,
        )
        duplicates = exact.selectExpr("doc", "number", "true AS exact").union(
            near.selectExpr("doc", "number", "false")
        )
        agg_exprs = (
            "collect_list(number) AS numbers",
            "count_if(exact) AS exact",
            "count_if(NOT exact) AS near",
        )
        return hint_hash_join(stage(aggregate(duplicates, ["doc"], *agg_exprs)))


def _find_near_duplicate_lines(
    texts: DataFrame,
    distinct_lines: DataFrame,
    max_edits: int,
    similarity: Fraction,
    materialize: Stage,
) -> DataFrame:
    """Return the ``doc`` and ``number`` of each distinct line that is a near duplicate of an earlier one."""
    n_segments = distinct_lines.count() * len(_plan_segments(max_edits))
    segment_matches = _pair_lines_by_key(
        distinct_lines.select("rank", "stretches"), _generate_segment_keys, n_segments
    )
    ranks = segment_matches.select(
        explode(array("rank", "earlier")).alias("rank")
    ).distinct()
    candidates_by_doc = aggregate(
        distinct_lines.join(ranks, "rank"),
        ["doc"],
        "collect_list(struct(rank, number)) AS wanted",
    )

    def attach_line_text(lines: Column) -> Column:
        return transform(
            "wanted", lambda entry: entry.withField("text", lines[entry["number"]])
        )

    candidates = materialize(
        texts.join(hint_hash_join(candidates_by_doc), "doc").select(
            "doc", inline(bind(split("text", "\n"), attach_line_text))
        )
    )
    n_variants = (
        candidates.selectExpr(
            f"bigint(sum(pow(octet_length(text) + 2, {max_edits})))"
        ).first()[0]
        or 0
    )
    pairs = _pair_lines_by_key(
        candidates.select("rank", "text"),
        partial(_generate_variant_keys, max_edits),
        n_variants,
    ).distinct()
    earlier_lines = candidates.selectExpr("rank AS earlier", "text AS partner")
    text_pairs = (
        skew_join(pairs, earlier_lines, ["earlier"], "inner")
        .join(candidates, "rank")
        .drop("rank", "earlier")
    )
    return map_batches(
        text_pairs,
        partial(_verify_candidates, max_edits, similarity),
        f"doc {KEY_TYPE}, number int",
    ).distinct()


def _pair_lines_by_key(
    lines: DataFrame, key_fn: Callable[[Batches], Keys], n_keys: int
) -> DataFrame:
    """For each key, pair the ``rank`` of every line but the first with that of an ``earlier`` line sharing the key."""
    shards = choose_shard_count(lines.sparkSession, n_keys)

    def pair_with_min_rank(
        keys: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        _, inverse = distinct(keys[None])
        pairs = np.stack([ranks, reduce_by_key(np.minimum, inverse, ranks)[inverse]])
        return pairs, pairs[0] != pairs[1]

    def emit_keys(batches: Batches) -> Iterator[np.ndarray]:
        # Emit each key once per batch. Its other lines are each shuffled with the first under a per-pair salted key.
        for keys, ranks in key_fn(batches):
            pairs, has_earlier = pair_with_min_rank(keys, ranks)
            local_pairs, _ = distinct(pairs[:, has_earlier])
            salted_keys = hash_columns(local_pairs)
            keys = np.concatenate([keys[~has_earlier], salted_keys, salted_keys]).view(
                np.int64
            )
            yield np.stack(
                [
                    assign_shards(keys[None], shards),
                    keys,
                    np.concatenate([ranks[~has_earlier], *local_pairs]),
                ]
            )

    def build_pairs(batches: Batches) -> Iterator[np.ndarray]:
        for _, (_, keys, ranks) in arrivals(batches):
            pairs, has_earlier = pair_with_min_rank(keys, ranks)
            yield pairs[:, has_earlier]

    return map_batches(
        gather_bundles(scatter_bundles(lines, emit_keys, shards)),
        build_pairs,
        "rank long, earlier long",
    )


def _summarize_lines(max_edits: int, batches: Batches) -> Iterator[tuple]:
    for batch in split_text_batches(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        words, offsets = hash_words(lines.flatten())
        nonblank_indices = np.flatnonzero(np.diff(offsets))
        starts, lengths = offsets[nonblank_indices], np.diff(offsets)[nonblank_indices]
        row_indices = pc.list_parent_indices(lines).to_numpy()[nonblank_indices]
        digests = [
            xxhash.xxh3_128_digest(words[start : start + n])
            for start, n in zip(starts.tolist(), lengths.tolist())
        ]

        segment_hashes = _hash_segments(words, starts, lengths, max_edits)
        segment_offsets = (
            np.arange(len(nonblank_indices) + 1, dtype=np.int32)
            * segment_hashes.shape[1]
        )
        line_numbers = nonblank_indices - lines.offsets.to_numpy()[row_indices]
        yield batch["doc"].take(
            row_indices
        ), line_numbers, digests, pa.ListArray.from_arrays(
            segment_offsets, segment_hashes.ravel()
        )


def _plan_segments(max_edits: int) -> list[tuple[int, int, int]]:
    """Return the ``(length_diff, segment, shift)`` combinations to hash for each line.

    If a match is ``length_diff`` words shorter and split into ``max_edits + 1`` segments, at least one
    ``segment`` appears unchanged in the line at some ``shift``.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(
            max(-segment, length_diff - max_edits + segment),
            min(segment, length_diff + max_edits - segment) + 1,
        )
    ]


def _hash_segments(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return a row of segment keys per line. Any two lines within ``max_edits`` edits share at least one key."""
    prefix_sums = np.append(np.uint64(0), np.cumsum(words))
    keys = []
    for length_diff, segment, shift in _plan_segments(max_edits):
        match_lengths = lengths - length_diff
        begin, end = (
            starts
            + np.clip(match_lengths * boundary // (max_edits + 1) + shift, 0, lengths)
            for boundary in (segment, segment + 1)
        )
        keys.append(
            hash_columns(
                [prefix_sums[end] - prefix_sums[begin], match_lengths], seed=segment
            ).view(np.int64)
        )
    return np.stack(keys, axis=1)


def _generate_segment_keys(batches: Batches) -> Keys:
    def extract_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ranks = np.repeat(
            batch["rank"].to_numpy(),
            pc.list_value_length(batch["stretches"]).to_numpy(),
        )
        return batch["stretches"].flatten().to_numpy().view(np.uint64), ranks

    return _coalesce_batches(map(extract_keys, batches))


def _generate_variant_keys(max_edits: int, batches: Batches) -> Keys:
    def iter_line_keys() -> Keys:
        for batch in split_text_batches(batches):
            words, offsets = hash_words(batch["text"])
            for rank, (start, stop) in zip(
                batch["rank"].to_pylist(), pairwise(offsets)
            ):
                for n_wildcards in range(1, max_edits + 1):
                    yield from (
                        (keys, np.full(len(keys), rank))
                        for keys in _hash_variants(words[start:stop], n_wildcards)
                    )

    return _coalesce_batches(iter_line_keys())


def _coalesce_batches(batches: Iterable[tuple[np.ndarray, np.ndarray]]) -> Keys:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch[0])
        if size >= RECORDS_PER_SHARD // 2:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, size = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _hash_variants(
    words: np.ndarray, n_wildcards: int, start: int = 0
) -> Iterator[np.ndarray]:
    """Yield polynomial hashes of a line with ``n_wildcards`` wildcards substituted or inserted from ``start`` on."""
    if n_wildcards == 1:
        powers = np.cumprod(np.full(len(words) + 1, HASH_MULTIPLIER, np.uint64))
        prefix = np.append(np.uint64(0), np.cumsum(words * powers[:-1]))
        prefix_with_wildcard = prefix + WILDCARD_HASH * powers
        suffix = prefix[-1] - prefix
        yield np.concatenate(
            [
                prefix_with_wildcard[start:-1] + suffix[start + 1 :],
                (prefix_with_wildcard + suffix * HASH_MULTIPLIER)[start:],
            ]
        )
    elif n_wildcards:
        for i in range(start, len(words) + 1):
            yield from _hash_variants(
                np.insert(words, i, WILDCARD_HASH), n_wildcards - 1, i + 1
            )
            if i < len(words):
                yield from _hash_variants(
                    np.insert(np.delete(words, i), i, WILDCARD_HASH),
                    n_wildcards - 1,
                    i + 1,
                )


def _verify_candidates(
    max_edits: int, similarity: Fraction, batches: Batches
) -> Iterator[list]:
    def is_near_duplicate(line: bytes, earlier_line: bytes) -> bool:
        alignments = _iter_alignments(line.split(), earlier_line.split(), max_edits)
        return any(
            unchanged >= similarity * (unchanged + edits)
            for unchanged, edits in alignments
        )

    for batch in split_text_batches(batches):
        text_columns = (
            batch[name].cast(pa.binary()).to_pylist() for name in ("text", "partner")
        )
        yield batch.filter(
            pa.array(list(map(is_near_duplicate, *text_columns)))
        ).select(["doc", "number"]).columns


def _iter_alignments(
    left: Sequence[bytes], right: Sequence[bytes], max_edits: int
) -> Iterator[tuple[int, int]]:
    """Yield (unchanged words, edits) for alignments of two lines, trying each edit type at the first mismatch."""
    prefix_len = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    if prefix_len is None:
        if abs(len(left) - len(right)) <= max_edits:
            yield min(len(left), len(right)), abs(len(left) - len(right))
    elif max_edits:
        for a, b in ((1, 1), (1, 0), (0, 1)):
            for unchanged, edits in _iter_alignments(
                left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
            ):
                yield prefix_len + unchanged, edits + 1
