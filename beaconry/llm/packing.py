"""Pack tokenized documents into fixed-length training sequences.

Each partition runs the online sum-of-squares bin packing algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and
Weber, 2006) on its own documents, so no shuffle is needed. Each bin is a context window. The algorithm keeps
roughly the same number of windows at every fill level, so that most documents fill some window exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, count
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from beaconry.llm.documents import text
from beaconry.llm.tasks import Batches, map_batches, split_text_batches
from beaconry.llm.tokenizing import Tokenizer

PIECE_SCHEMA = "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, token_ids binary"
# A task flushes its open windows when their total capacity reaches this many tokens.
OPEN_TOKENS = 1 << 23
TOKENS_PER_BATCH = 1 << 20
SEQUENCES_PER_PARTITION = 1 << 33


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SumOfSquaresPacker:
    """Tracks the open windows of one partition. ``levels[h]`` is the number of windows holding ``h`` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding an item minimizes the sum of squared window counts.

        Ties go to the fullest level. Level 0 means opening a new window.
        """
        source_counts = self.levels[: self.capacity - size + 1]
        target_counts = self.levels[size:]
        source_delta = 1 - 2 * source_counts
        target_delta = 1 + 2 * target_counts
        source_delta[0] = target_delta[-1] = 0
        feasible = source_counts > 0
        feasible[0] = True
        fullest_first = np.flatnonzero(feasible)[::-1]
        return int(
            fullest_first[np.argmin((source_delta + target_delta)[fullest_first])]
        )

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a document and yield any windows it fills. It is split only if it exceeds the window capacity."""
        while len(piece.ids) > self.capacity:
            head, piece = piece.cut(self.capacity)
            yield [head]
        # Copy the remainder: it may stay buffered for a long time, and a view would keep the whole document in memory.
        piece = piece._replace(ids=piece.ids.copy())
        level = self.best_level(len(piece.ids))
        window = [*self._take(level), piece] if level else [piece]
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self.levels[level] += 1
            self._windows[level].append(window)

    def close(self, max_padding: int) -> Iterator[list[Piece]]:
        """Flush all open windows. Those with more than ``max_padding`` free tokens are concatenated and re-split."""
        window, remaining_capacity = [], self.capacity
        for level in np.repeat(np.arange(self.capacity + 1), self.levels):
            if self.capacity - level <= max_padding:
                yield self._take(level)
                continue
            for piece in self._take(level):
                if len(piece.ids) >= remaining_capacity:
                    head, piece = piece.cut(remaining_capacity)
                    yield [*window, head]
                    window, remaining_capacity = [], self.capacity
                if len(piece.ids):
                    window.append(piece)
                    remaining_capacity -= len(piece.ids)
        if window:
            yield window

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        return self._windows[level].pop()


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: int = 32,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    A document is its token IDs followed by ``end_id``, ``doc_tokens`` in total. A piece holds ``length`` of them from
    ``start``, as little-endian 32-bit ``token_ids``, at ``offset`` in sequence ``sequence_id``. Each sequence needs at
    most ``max_padding`` padding tokens, except the last of a partition or of a flush at ``OPEN_TOKENS``.

    A null or empty text yields only ``end_id``. Every row is packed, even if its ID is null or duplicated,
    and other columns are dropped. Each partition is packed in ID order, so that a retried task
    produces the same sequences.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    texts = docs.select(
        col("doc_id").cast("long"), text().alias("text")
    ).sortWithinPartitions("doc_id", "text")
    return map_batches(
        texts,
        partial(_pack_partition, tokenizer, capacity, end_id, max_padding),
        PIECE_SCHEMA,
        holds=tokenizer,
    )


def _pack_partition(
    tokenizer: Tokenizer, capacity: int, end_id: int, max_padding: int, batches: Batches
) -> Iterator[zip]:
    def iter_windows() -> Iterator[list[Piece]]:
        packer = SumOfSquaresPacker(capacity)
        for batch in split_text_batches(batches):
            all_ids, offsets = tokenizer.encoder()(batch["text"])
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), np.split(all_ids, offsets[1:-1])
            ):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
                yield from packer.add(Piece(doc_id, 0, len(ids), ids))
                if packer.levels.sum() * capacity >= OPEN_TOKENS:
                    yield from packer.close(max_padding)
        yield from packer.close(max_padding)

    sequences = zip(
        count(TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION), iter_windows()
    )
    for sequence_batch in batched(sequences, TOKENS_PER_BATCH // capacity + 1):
        yield zip(
            *(
                row
                for sequence_id, window in sequence_batch
                for row in _rows(sequence_id, window)
            )
        )


def _rows(sequence_id: int, window: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in window:
        yield sequence_id, offset, piece.doc_id, piece.start, len(
            piece.ids
        ), piece.doc_tokens, piece.ids.tobytes()
        offset += len(piece.ids)
