"""Pretrained tokenizers, read from disk once and serialized with the tasks that use them."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from hashlib import sha256
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from beaconry.llm.hashing import buffers_to_byte_strings, hash_spans, texts_to_buffers
from beaconry.llm.tasks import get_or_load, concat_ranges

LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
# A worker clears its word cache once it exceeds this many token ids (about 80 MB).
CACHED_IDS = 6_000_000

# Pre-tokenization pattern that byte-level BPE applies before merging.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches long words and words with characters outside the Latin range, which is stable across Unicode versions.
UNUSUAL_WORD = "(?s)^.{64}|[^\\x00-\u024f]"
# SentencePiece represents a space with this character.
SPACE_MARKER = "\u2581"

# Maps a batch of texts to their concatenated token ids and the offsets that delimit each text's ids.
EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary file and the library that reads it."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def from_file(cls, filename: str, folder: str | None = None) -> Tokenizer:
        """Read a ``.json`` or ``.model`` file. Relative paths resolve against ``folder`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), filename)
        if path.suffix not in LIBRARIES:
            raise ValueError(f"{path} is not one of {', '.join(LIBRARIES)}")
        return cls(LIBRARIES[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """SHA-256 fingerprint of the vocabulary file and the library's name and version."""
        return sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def encoder(self) -> EncodeFn:
        """Return the encoder, which is cached across consecutive tasks on a worker.

        It produces 32-bit token ids without adding special tokens, truncating or padding.
        """
        return get_or_load(self, _load_encoder)


def _load_encoder(tokenizer: Tokenizer) -> EncodeFn:
    return (
        _load_sentencepiece if tokenizer.library == "sentencepiece" else _load_json
    )(tokenizer.content)


def _encode_each(
    encode: Callable[[str], list[int]], texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    offsets = [0]

    def encode_and_record_offset(text: str) -> list[int]:
        offsets.append(offsets[-1] + len(ids := encode(text)))
        return ids

    return np.fromiter(
        chain.from_iterable(map(encode_and_record_offset, texts)), np.uint32
    ), np.array(offsets)


class _WordCache:
    """Caches token ids per word. Only valid for tokenizers whose tokens never span a word and the following space."""

    def __init__(self, encode_word: Callable[[str], list[int]]):
        self._encode_word = encode_word
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self._firsts, self._counts, self._spellings = np.empty((3, 0), np.int32)
        self._words = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = texts_to_buffers(texts)
        # Split only at spaces that follow visible ASCII or a two-byte letter, as other characters may be whitespace.
        is_non_space = (data > 0x20) & (data < 0x7F)
        is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_non_space[:-1] & (data[1:] == 0x20)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        codes, hashes = pd.factorize(
            hash_spans(data, boundaries[:-1], np.diff(boundaries)), sort=True
        )
        representatives = np.empty(len(hashes), np.int64)
        representatives[codes] = np.arange(len(codes))
        self._learn(
            hashes,
            data.tobytes(),
            boundaries[representatives],
            boundaries[representatives + 1],
        )
        cache_indices = np.searchsorted(self._hashes, hashes)
        words = buffers_to_byte_strings(data, boundaries)
        if (
            not self._words.take(self._spellings[cache_indices])
            .take(codes)
            .equals(words)
        ):
            # Hash collision: bypass the cache for this batch.
            ids, word_offsets = _encode_each(
                self._encode_word, words.cast(pa.large_string()).to_pylist()
            )
            return ids, word_offsets[np.searchsorted(boundaries, offsets)]
        starts = self._firsts[cache_indices][codes]
        counts = self._counts[cache_indices][codes]
        return (
            self._ids[concat_ranges(starts, counts)],
            np.append(0, np.cumsum(counts))[np.searchsorted(boundaries, offsets)],
        )

    def _learn(
        self, hashes: np.ndarray, data: bytes, starts: np.ndarray, stops: np.ndarray
    ) -> None:
        if len(self._ids) > CACHED_IDS:
            self._forget()
        positions = np.searchsorted(self._hashes, hashes)
        is_new = positions == np.searchsorted(self._hashes, hashes, "right")
        words = [
            data[start:stop].decode()
            for start, stop in zip(starts[is_new].tolist(), stops[is_new].tolist())
        ]
        ids, offsets = _encode_each(self._encode_word, words)
        self._hashes = np.insert(self._hashes, positions[is_new], hashes[is_new])
        self._firsts = np.insert(
            self._firsts, positions[is_new], offsets[:-1] + len(self._ids)
        )
        self._counts = np.insert(self._counts, positions[is_new], np.diff(offsets))
        self._spellings = np.insert(
            self._spellings, positions[is_new], np.arange(len(words)) + len(self._words)
        )
        self._words = pa.concat_arrays(
            [self._words, pa.array(words, pa.large_binary())]
        )
        self._ids = np.append(self._ids, ids)


def _load_sentencepiece(content: bytes) -> EncodeFn:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    probe = " a  \uff21\t"
    only_escapes_spaces = processor.normalize(probe) == f" {probe}".replace(
        " ", SPACE_MARKER
    )
    pieces = processor.id_to_piece(list(range(len(processor))))
    if not only_escapes_spaces or any(
        SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
    ):
        return lambda texts: _encode_each(processor.encode, texts.to_pylist())

    # SentencePiece prepends a space to its input, so drop the word's first space before encoding.
    cache = _WordCache(
        lambda word: processor.encode(word[1:]) or [processor.piece_to_id(SPACE_MARKER)]
    )
    return lambda texts: cache.encode(
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    )


def _load_json(content: bytes) -> EncodeFn:
    hf_tokenizer = tokenizers.Tokenizer.from_buffer(content)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()

    def encode_with_hf(text: str) -> list[int]:
        return hf_tokenizer.encode(text, add_special_tokens=False).ids

    if not (ranks := _merge_ranks(json.loads(content))):
        return lambda texts: _encode_each(encode_with_hf, texts.to_pylist())

    # Use tiktoken for plain Latin words: it gives the same ids and is several times faster.
    tiktoken_encoding = tiktoken.Encoding(
        "ranks", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
    added_token_patterns = [
        re.escape(token.content)
        for token in hf_tokenizer.get_added_tokens_decoder().values()
    ]
    fallback_pattern = re.compile("|".join([UNUSUAL_WORD, *added_token_patterns]))
    return _WordCache(
        lambda word: (
            encode_with_hf(word)
            if fallback_pattern.search(word)
            else tiktoken_encoding.encode_ordinary(word)
        )
    ).encode


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with merges in id order. Return None for other tokenizers."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        != ("BPE", "ByteLevel", True)
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(map(model.get, unsupported_options))
        or any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in added_tokens
        )
    ):
        return None
    merged_tokens = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    ids = [model["vocab"][token] for token in merged_tokens]
    # The vocabulary represents visible bytes as themselves and remaps the rest to code points starting at 256.
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped_bytes = sorted(set(range(256)) - set(visible_bytes))
    char_to_byte = {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + i): byte for i, byte in enumerate(remapped_bytes)
    }
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
