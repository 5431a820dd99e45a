"""Tests for text batch splitting and word hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from beaconry.llm.hashing import hash_words
from beaconry.llm.tasks import BATCH_BYTES, split_text_batches


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b" * 7, "c" * 31, "é", "\0", " ", "\n"])).map(
            "".join
        )
    )
)
def test_hashes_match_iff_words_match(texts):
    hashes, offsets = hash_words(pa.array(texts, pa.string()))
    words_by_text = [text.encode().split() for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, words_by_text))
    words = [word for text_words in words_by_text for word in text_words]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_hash_avoids_block_chaining_collision():
    # The second word is crafted to collide with the first under naive block chaining.
    (original_hash, crafted_hash), _ = hash_words(
        pa.array(["internationalism afqanbgg46en3hn0"])
    )
    assert original_hash != crafted_hash


def test_splits_batches_at_text_boundaries_without_data_loss():
    texts = [
        "",
        "a" * (BATCH_BYTES - 1),
        "b",
        "",
        "c" * (2 * BATCH_BYTES),
        *["é" * (BATCH_BYTES // 6)] * 7,
    ]
    chunks = [
        batch["text"].to_pylist()
        for batch in split_text_batches(iter([pa.record_batch({"text": texts})]))
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        sum(len(text.encode()) for text in chunk[1:]) <= BATCH_BYTES for chunk in chunks
    )
