"""Remove long byte substrings that occur more than once in a corpus.

A suffix array of the whole corpus does not fit on one machine, so the corpus is sharded such that identical
windows are co-located. A window's anchor is its minimizer (the minimum hash of its shorter substrings), and a
segment is a run of windows with the same anchor. Identical windows have the same anchor, so a segment whose
anchor occurs only once contains no duplicates. Identical segments are deduplicated and marked as repeated in full.
The rest are partitioned by anchor, and :mod:`beaconry.llm.bwt` finds the shared windows within each shard.

If a skewed anchor has too many distinct segments for one shard, they are split again with longer anchors.
At the last level the anchor is the whole window, so no further skew is possible.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    get,
    inline,
    lit,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from beaconry.llm import bwt
from beaconry.llm.documents import (
    KEY_TYPE,
    join_results,
    bind,
    hint_hash_join,
    select_keyed_texts,
    words_with_whitespace,
    text,
)
from beaconry.llm.hashing import (
    HASH_MULTIPLIER,
    buffers_to_byte_strings,
    hash_words,
    texts_to_buffers,
)
from beaconry.llm.tasks import (
    Batches,
    map_batches,
    concat_ranges,
    run_start_mask,
    split_text_batches,
)
from beaconry.operators.relational import aggregate, skew_join, min_by_exprs
from beaconry.storage.scratch import Stage, stage, staging_area

SHARD_BYTES = bwt.MAX_BYTES // 4
SEGMENT_WINDOWS = 1024
# Number of windows hashed per chunk, sized to fit in the CPU cache.
CHUNK_WINDOWS = 1 << 16
# Hash bytes per word. Two passages that differ in a single word collide with a probability of 1 in 17 million.
WORD_BYTES = 3

_IS_REPEATED_AGG = "count(*) > 1 OR any(periodic) AS recurs"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 400,
    shard_bytes: int = SHARD_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Add ``repeats`` (``start`` and ``end`` of each maximal duplicate byte span) and ``kept`` (the remaining bytes).

    A byte of a UTF-8 text is a duplicate if it lies in a substring of ``min_length`` bytes that also occurs at
    another position, in the same text or a different one. All occurrences are removed, including the first and
    overlapping ones. Span boundaries may fall inside a multi-byte character, so ``kept`` is binary.

    Byte matching misses passages of short words and re-wrapped text. If ``min_words`` is set, the same search
    also runs on word sequences, with each word encoded as a hash of ``WORD_BYTES`` bytes. This adds ``passages``
    (word spans covered by duplicates of at least ``min_words`` words) and ``clean_text`` (the text without them).

    Null texts are treated as empty, and texts are never truncated. Each row counts as an occurrence of
    its text, so duplicate rows match each other and the text is removed from all of them.
    """
    texts = select_keyed_texts(docs)
    duplicates = _find_duplicate_spans(
        texts.withColumn("text", col("text").cast("binary")),
        "repeats",
        min_length,
        1,
        shard_bytes,
    )
    if min_words is not None:
        encoded_texts = map_batches(
            texts, _encode_words, f"doc {KEY_TYPE}, text binary"
        )
        duplicates = duplicates.join(
            _find_duplicate_spans(
                encoded_texts, "passages", min_words, WORD_BYTES, shard_bytes
            ),
            "doc",
            "full",
        )

    def build_result_columns(result: Column) -> dict[str, Column]:
        spans = coalesce(result["repeats"], array())
        remaining_bytes = bind(
            text().cast("binary"),
            lambda content: bind(spans, partial(_remove_byte_spans, content)),
        )
        if min_words is None:
            return {"repeats": spans, "kept": remaining_bytes}
        passages = result["passages"]
        clean_text = when(passages.isNull(), text()).otherwise(
            _remove_word_spans(passages)
        )
        return {
            "repeats": spans,
            "kept": remaining_bytes,
            "passages": coalesce(passages, array()),
            "clean_text": clean_text,
        }

    return join_results(docs, hint_hash_join(duplicates), build_result_columns)


def _find_duplicate_spans(
    texts: DataFrame,
    output_col: str,
    min_symbols: int,
    symbol_bytes: int,
    shard_bytes: int,
) -> DataFrame:
    """Return the maximal spans of repeated symbols for each ``doc`` that has any."""
    length = min_symbols * symbol_bytes
    if not 2 <= length <= shard_bytes <= SHARD_BYTES:
        raise ValueError(f"need 2 <= bytes of a repeat <= shard_bytes <= {SHARD_BYTES}")
    anchor_lengths = sorted({length // 3 + 1, length - length // 16, length})
    with staging_area(texts.sparkSession) as materialize:
        spans = _find_repeated_window_spans(
            texts, length, anchor_lengths, shard_bytes, materialize
        )
        # Only count windows that are aligned to a symbol boundary.
        aligned_bounds = (
            f"(start + {symbol_bytes - 1}) DIV {symbol_bytes} AS start",
            f"end DIV {symbol_bytes} AS end",
        )
        spans = spans.selectExpr("doc", *aligned_bounds).filter(
            f"end - start >= {min_symbols}"
        )
        sorted_spans = sort_array(collect_set(struct("start", "end")))
        return stage(
            spans.groupBy("doc").agg(bind(sorted_spans, _merge_spans).alias(output_col))
        )


def _encode_words(batches: Batches) -> Iterator[tuple]:
    for batch in split_text_batches(batches):
        hashes, offsets = hash_words(batch["text"])
        codes = hashes.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES].ravel()
        yield batch["doc"], buffers_to_byte_strings(codes, offsets * WORD_BYTES)


def _find_repeated_window_spans(
    texts: DataFrame,
    length: int,
    anchor_lengths: Sequence[int],
    shard_bytes: int,
    materialize: Stage,
) -> DataFrame:
    """Return ``doc``, ``start`` and ``end`` for runs of repeated windows. Each window is in at most one run."""
    schema = f"doc {dict(texts.dtypes)['doc']}, start long, size int, anchor long, digest binary, periodic boolean"
    with staging_area(texts.sparkSession) as materialize_temp:
        segments = materialize_temp(
            map_batches(
                texts, partial(_split_into_segments, length, anchor_lengths[0]), schema
            )
        )
        redundant_spans, segments = segments.filter("digest IS NULL"), segments.filter(
            "digest IS NOT NULL"
        )
        repeated_anchors = aggregate(segments, ["anchor"], _IS_REPEATED_AGG).filter(
            "recurs"
        )
        segments = materialize(
            skew_join(
                segments,
                hint_hash_join(repeated_anchors.select("anchor")),
                ["anchor"],
                "inner",
            )
        )
        redundant_spans = materialize(
            redundant_spans.selectExpr("doc", "start", "start + size AS end")
        )

    agg_exprs = [
        "count(*) AS copies",
        *min_by_exprs(["doc", "start", "size", "periodic"]),
    ]
    distinct_segments = materialize(
        aggregate(segments, ["anchor", "digest"], *agg_exprs)
    )
    anchor_stats = aggregate(
        distinct_segments,
        ["anchor"],
        _IS_REPEATED_AGG,
        f"sum(size) > {shard_bytes} AS crowded",
    )
    candidates_by_doc = aggregate(
        skew_join(
            distinct_segments,
            hint_hash_join(anchor_stats.filter("recurs")),
            ["anchor"],
            "inner",
        ),
        ["doc"],
        "collect_list(struct(anchor, digest, crowded, start, size)) AS wanted",
    )

    def extract_segments(content: Column) -> Column:
        return transform(
            "wanted",
            lambda segment: segment.withField(
                "text", substr(content, segment["start"] + 1, segment["size"])
            ),
        )

    segment_texts = materialize(
        texts.join(hint_hash_join(candidates_by_doc), "doc")
        .select(inline(bind(col("text"), extract_segments)))
        .drop("start", "size")
    )
    by_anchor = (
        segment_texts.filter("NOT crowded")
        .drop("crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    segment_spans = map_batches(
        by_anchor, partial(_search_shards, length), "doc binary, start long, end long"
    )
    skewed_segments = segment_texts.filter("crowded").selectExpr(
        "digest AS doc", "text"
    )
    if not skewed_segments.isEmpty():
        segment_spans = segment_spans.union(
            _find_repeated_window_spans(
                skewed_segments, length, anchor_lengths[1:], shard_bytes, materialize
            )
        )

    full_matches = distinct_segments.filter("copies > 1").selectExpr(
        "digest", "0L AS first", "size AS last"
    )
    partial_matches = segment_spans.toDF("digest", "first", "last").join(
        hint_hash_join(full_matches), "digest", "anti"
    )
    matched_segments = skew_join(
        segments,
        hint_hash_join(full_matches.union(partial_matches)),
        ["digest"],
        "inner",
    )
    return matched_segments.selectExpr(
        "doc", "start + first AS start", "start + last AS end"
    ).union(redundant_spans)


def _split_into_segments(
    length: int, anchor_length: int, batches: Batches
) -> Iterator[tuple]:
    """Split texts into segments. A segment is ``periodic`` if its anchor recurs within it, so it may match itself.

    A run of redundant segments is a known duplicate and is not needed to match other texts, so it is
    collapsed into one row with a null ``digest``.
    """
    n_anchor_positions = length - anchor_length + 1
    for batch in batches:
        data, offsets = texts_to_buffers(batch["text"])
        boundaries = np.sort(np.concatenate([offsets, offsets - length + 1]))
        for chunk_start in range(0, len(data) - length + 1, CHUNK_WINDOWS):
            chunk = data[chunk_start : chunk_start + CHUNK_WINDOWS + length - 1]
            hashes = _rolling_reduce(
                chunk * np.uint64(HASH_MULTIPLIER),
                anchor_length,
                lambda a, b, shift: a * pow(HASH_MULTIPLIER, shift, 2**64) + b,
            )
            anchors = _rolling_reduce(
                hashes, n_anchor_positions, lambda a, b, _: np.minimum(a, b)
            )

            is_boundary = run_start_mask(anchors)
            is_boundary[
                boundaries[
                    slice(
                        *np.searchsorted(
                            boundaries, [chunk_start, chunk_start + len(anchors)]
                        )
                    )
                ]
                - chunk_start
            ] = True
            starts = np.flatnonzero(is_boundary)
            n_splits = -(-np.diff(starts, append=len(anchors)) // SEGMENT_WINDOWS)
            starts = np.repeat(starts, n_splits) + SEGMENT_WINDOWS * concat_ranges(
                np.zeros_like(starts), n_splits
            )
            ends_with_anchor = hashes[n_anchor_positions - 1 :] == anchors
            ends_with_anchor[starts] = False
            periodic = np.logical_or.reduceat(ends_with_anchor, starts)

            sizes = np.diff(starts, append=len(anchors)) + length - 1
            row_indices = np.searchsorted(offsets, chunk_start + starts, "right") - 1
            in_bounds = chunk_start + starts + sizes <= offsets[row_indices + 1]
            starts, sizes, row_indices = (
                starts[in_bounds],
                sizes[in_bounds],
                row_indices[in_bounds],
            )
            digests = [
                xxhash.xxh3_128_digest(chunk[start : start + size])
                for start, size in zip(starts.tolist(), sizes.tolist())
            ]

            redundant_mask = _redundant_segment_mask(row_indices, digests)
            output_indices = np.flatnonzero(
                ~redundant_mask | run_start_mask(redundant_mask)
            )
            sizes = (
                np.maximum.reduceat(starts + sizes, output_indices)
                - starts[output_indices]
            )
            starts, row_indices, periodic = (
                starts[output_indices],
                row_indices[output_indices],
                periodic[in_bounds][output_indices],
            )
            digests = [
                None if is_redundant else digests[i]
                for i, is_redundant in zip(
                    output_indices.tolist(), redundant_mask[output_indices].tolist()
                )
            ]
            starts_in_doc = chunk_start + starts - offsets[row_indices]
            yield batch["doc"].take(row_indices), starts_in_doc, sizes, anchors[
                starts
            ].view(np.int64), digests, periodic


def _redundant_segment_mask(
    row_indices: np.ndarray, digests: list[bytes]
) -> np.ndarray:
    """Return a mask of the segments that have already occurred twice in the same text."""
    mask = np.zeros(len(row_indices), bool)
    counts = Counter()
    if len(set(digests)) < len(digests):
        for i, segment in enumerate(zip(row_indices.tolist(), digests)):
            counts[segment] += 1
            mask[i] = counts[segment] > 2
    return mask


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. ``combine`` also gets the offset between its halves."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = combine(values[:-shift], values[shift:], shift)
        covered = covered + shift
    return values


def _search_shards(length: int, batches: Batches) -> Iterator[tuple]:
    """Pack segments into shards without splitting an anchor, and search each shard. Input must be sorted by anchor."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.select(["anchor", "digest", "text"]).to_pydict().values())
    )
    shard, shard_size = {}, 0
    for _, segments in groupby(rows, key=lambda row: row[0]):
        anchor_segments = {digest: content for _, digest, content in segments}
        shard |= anchor_segments
        shard_size += sum(map(len, anchor_segments.values()))
        if shard_size >= SHARD_BYTES:
            yield _search_shard(shard, length)
            shard, shard_size = {}, 0
    if shard:
        yield _search_shard(shard, length)


def _search_shard(segments: dict[bytes, bytes], length: int) -> tuple:
    data = np.frombuffer(b"".join(segments.values()), np.uint8)
    sizes = np.array([len(content) for content in segments.values()])
    offsets = np.cumsum(sizes) - sizes
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets, sizes - length + 1)] = True
    # No window starts at the last byte of a segment, so runs never cross segment boundaries.
    run_bounds = np.flatnonzero(
        np.diff(bwt.find_repeated_starts(data, is_window_start, length), prepend=False)
    )
    starts, stops = run_bounds[::2], run_bounds[1::2]
    segment_indices = np.searchsorted(offsets, starts, "right") - 1
    digests = list(segments)
    return (
        [digests[i] for i in segment_indices],
        starts - offsets[segment_indices],
        stops - offsets[segment_indices] + length - 1,
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. The spans must be sorted, and none may contain another."""
    start_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["start"] > get(spans, i - 1)["end"], lit(True)),
    )
    end_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["end"] < get(spans, i + 1)["start"], lit(True)),
    )
    return zip_with(
        start_spans, end_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_byte_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``. ``concat_ws`` only accepts strings, and the round-trip cast is lossless."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(content).cast("long"))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substr(content, start + 1, end - start).cast("string"),
    )
    return concat_ws("", gaps).cast("binary")


def _remove_word_spans(spans: Column) -> Column:
    """Remove the words in ``spans`` from the text, along with each word's leading whitespace."""

    def concat_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.size(words).cast("long"))
        return concat_ws(
            "",
            flatten(
                zip_with(
                    starts,
                    ends,
                    lambda start, end: F.slice(words, start + 1, end - start),
                )
            ),
        )

    return bind(words_with_whitespace(), concat_remaining_words)
