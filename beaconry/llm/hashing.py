"""Vectorized 64-bit word hashing for batches of texts, computed directly on their Arrow buffers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Hashing is vectorized for words up to this many bytes; longer words are hashed individually.
SHORT_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def fold_columns(rows: Sequence[np.ndarray]) -> np.ndarray:
    """Combine rows of ids or hashes into one polynomial hash per column, without final bit mixing."""
    hashes = rows[0].view(np.uint64) * HASH_MULTIPLIER
    for row in rows[1:]:
        hashes += row.view(np.uint64)
        hashes *= HASH_MULTIPLIER
    return hashes


def hash_columns(rows: Sequence[np.ndarray], seed: int = 0) -> np.ndarray:
    return mix64(fold_columns(rows) + seed)


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a text array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from buffers; the zero-copy inverse of :func:`texts_to_buffers`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the word hashes and each text's offsets into them."""
    data, offsets = texts_to_buffers(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    return hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the given non-empty byte spans.

    Each 8-byte block is added back after mixing. Otherwise each step would be invertible,
    and a final block could be crafted to make a word collide with any other.
    """
    blocks_by_offset = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = lengths.view(np.uint64) * HASH_MULTIPLIER
    pending = np.arange(len(starts))
    for offset in range(0, SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        excess_bits = 8 * np.maximum(8 - remaining_bytes, 0).view(np.uint64)
        block = blocks_by_offset[starts[pending] + offset] << excess_bits
        hashes[pending] = mix64(hashes[pending] ^ block) + block
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
