"""Tests for encoding, token counting and packing, using the tokenizer libraries as the reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import cache
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lower

from beaconry.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    _pack_partition,
    pack_documents,
)
from beaconry.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from beaconry.llm.token_counts import count_tokens
from beaconry.llm.tokenizing import Tokenizer
from tests.llm.corpus import (
    PASSTHROUGH_COLUMNS,
    collect_and_check,
    documents,
    make_edge_case_rows,
    generate_text,
)

SPACES = [" ", "  ", "\n", "\t", "\xa0", "\x85", "\x1c", "▁"]
EDGE_CASE_FRAGMENTS = [*SPACES, "'s", "'", "the", "É", "12", "<|endoftext|>", "</s>"]

load_cached_tokenizer = cache(Tokenizer.from_file)


@cache
def library(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_proto=load_cached_tokenizer(name).content
        ).encode
    tokenizer = tokenizers.Tokenizer.from_buffer(load_cached_tokenizer(name).content)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", [PACKING_TOKENIZER, COUNTING_TOKENIZER, "word_bpe_49k.json"]
)
@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = load_cached_tokenizer(name).encoder()(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(library(name), texts)
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
@pytest.mark.parametrize("cached_ids", [10**6, 1])
def test_encoder_handles_word_hash_collisions(name, cached_ids, monkeypatch):
    monkeypatch.setattr("beaconry.llm.tokenizing.CACHED_IDS", cached_ids)
    monkeypatch.setattr(
        "beaconry.llm.tokenizing.hash_spans",
        lambda data, starts, lengths: lengths.view(np.uint64),
    )
    for texts in (
        ["x internationally"],
        ["x sjdpcecKaLPQlUr"],
        ["the cat", "", "a dog sat"],
        ["x internationally"],
    ):
        ids, offsets = load_cached_tokenizer(name).encoder()(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
            map(library(name), texts)
        )


def test_counts_are_cached_by_text_and_tokenizer(spark, tmp_path):
    def check_counts_and_get_cache_size(rows, name: str, **options) -> int:
        docs = documents(spark, rows, [*PASSTHROUGH_COLUMNS, "n_tokens"])
        for row in collect_and_check(
            count_tokens(docs, load_cached_tokenizer(name), str(tmp_path), **options),
            rows,
        ):
            assert row.n_tokens == len(
                library(name)((row.text.lower() if options else row.text) or "")
            )
        return spark.read.parquet(str(tmp_path)).count()

    rows = [*make_edge_case_rows(), *((n, "a hundred copies") for n in range(100))]
    n_texts = len({text or "" for _, text in rows})
    assert check_counts_and_get_cache_size(rows, COUNTING_TOKENIZER) == n_texts
    assert (
        check_counts_and_get_cache_size(
            [*rows, (1, "something new")], COUNTING_TOKENIZER
        )
        == n_texts + 1
    )
    assert (
        check_counts_and_get_cache_size(
            [(1, "Something NEW")], COUNTING_TOKENIZER, normalise=lower
        )
        == n_texts + 1
    )
    assert (
        check_counts_and_get_cache_size([(1, "something new")], PACKING_TOKENIZER)
        == n_texts + 2
    )


@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimizes_sum_of_squares(sizes):
    packer = SumOfSquaresPacker(12)
    for size in sizes:

        def compute_placement_cost(level: int) -> int:
            counts = packer.levels.copy()
            counts[[level, level + size]] += [-1, 1]
            return (counts[1:-1] ** 2).sum()

        min_cost = min(
            compute_placement_cost(level)
            for level in range(13 - size)
            if level == 0 or packer.levels[level]
        )
        list(packer.add(Piece(0, 0, size, np.zeros(size))))
        assert (packer.levels**2).sum() == min_cost


def test_documents_can_be_reconstructed_from_packed_pieces(spark):
    rng = random.Random(6)
    rows = [
        *((n, generate_text(rng, int(rng.expovariate(1 / 40)))) for n in range(600)),
        *make_edge_case_rows(),
    ]
    pieces = pack_documents(
        documents(spark, rows),
        load_cached_tokenizer(PACKING_TOKENIZER),
        capacity=256,
        max_padding=8,
    ).collect()

    expected = Counter()
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for doc_id, text in rows:
        ids = [*library(PACKING_TOKENIZER)(text or ""), 0]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, position, token)
            for position, token in enumerate(ids, piece.start)
        )
        assert (piece.offset, piece.length) == (
            sequence_lengths[piece.sequence_id],
            len(ids),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert actual == expected
    assert max(sequence_lengths.values()) == 256
    assert sum(length < 248 for length in sequence_lengths.values()) <= 3
    assert sum(sequence_lengths.values()) > 0.99 * 256 * len(sequence_lengths)


def test_packer_flushes_open_sequences_at_limit_without_data_loss(monkeypatch):
    def pack_texts() -> list[tuple]:
        batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
        return [
            row
            for columns in _pack_partition(
                load_cached_tokenizer(PACKING_TOKENIZER), 128, 0, 4, iter([batch])
            )
            for row in zip(*columns)
        ]

    rng = random.Random(7)
    texts = [generate_text(rng, rng.randrange(60)) for _ in range(300)]
    monkeypatch.setattr(
        "pyspark.TaskContext.get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    baseline_pieces = pack_texts()
    monkeypatch.setattr("beaconry.llm.packing.OPEN_TOKENS", 4 * 128)
    pieces = pack_texts()
    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    assert pieces != baseline_pieces
    for sequence_id, offset, _, _, length, *_ in pieces:
        assert offset == sequence_lengths[sequence_id] <= 128 - length
        sequence_lengths[sequence_id] += length
    for doc_id, *_, ids in sorted(piece[2:] for piece in pieces):
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert list(tokens_by_doc.values()) == [
        [*library(PACKING_TOKENIZER)(text), 0] for text in texts
    ]


def test_empty_tables(spark, tmp_path):
    assert (
        count_tokens(
            documents(spark, []),
            load_cached_tokenizer(COUNTING_TOKENIZER),
            str(tmp_path),
        ).collect()
        == []
    )
    assert (
        pack_documents(
            documents(spark, []), load_cached_tokenizer(PACKING_TOKENIZER)
        ).collect()
        == []
    )
