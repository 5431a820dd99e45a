"""Build shingle sets, and store groups of similar sets as indices into the union of their tokens."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from beaconry.llm.bundles import pack, unpack_bundle
from beaconry.llm.hashing import HASH_MULTIPLIER, hash_words, mix64
from beaconry.llm.tasks import concat_ranges, run_start_mask

GROUP_FIELDS = (
    "tokens array<long>, members binary, sizes array<long>, parts array<long>"
)
# A connected component larger than this fraction of its cell gets its own group.
LARGE_PART_FRACTION = 1 / 8


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles. Fewer words form a single shingle."""
    words, offsets = hash_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    words = np.insert(words, np.repeat(offsets[1:], padding), 0)
    shingles = words[: max(len(words) - width + 1, 0)]
    for shift in range(1, width):
        shingles = shingles * HASH_MULTIPLIER + words[shift : shift + len(shingles)]
    shingles = mix64(shingles).view(np.int64)

    sets = []
    for start, stop in pairwise([0, *np.cumsum(n_words + padding).tolist()]):
        sorted_shingles = np.sort(shingles[start : max(stop - width + 1, start)])
        sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
    return sets


def set_ids(sets: Sequence[np.ndarray]) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(tokens) for tokens in sets], np.uint64
    ).view(np.int64)


def meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Check whether the Jaccard similarity meets the threshold, using exact arithmetic. Accepts scalars or arrays."""
    return overlap * threshold.denominator >= threshold.numerator * (
        size + other_size - overlap
    )


class TokenGroup(NamedTuple):
    """Non-empty sets, stored as their sorted token union, their concatenated indices into it, and their sizes.

    ``parts`` holds a component label for each set. Sets with the same label are known to be connected by
    similarity edges.
    """

    tokens: np.ndarray
    members: np.ndarray
    sizes: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(
        cls, sets: Sequence[np.ndarray], labels: np.ndarray | None = None
    ) -> TokenGroup:
        tokens, members = np.unique(np.concatenate(sets), return_inverse=True)
        return cls(
            tokens,
            members,
            np.array(list(map(len, sets))),
            np.arange(len(sets)) if labels is None else labels,
        )

    @classmethod
    def from_arrow(cls, group: pa.StructScalar) -> TokenGroup:
        tokens, sizes, labels = (
            group[field].values.to_numpy() for field in ("tokens", "sizes", "parts")
        )
        return cls(
            tokens,
            np.cumsum(unpack_bundle(group["members"].as_py())) % len(tokens),
            sizes,
            labels,
        )

    def stored(self) -> tuple:
        """Serialize to ``GROUP_FIELDS``. Similar sets cover most of their union, so delta-encoded indices are compact."""
        deltas = np.diff(self.members, prepend=0) % len(self.tokens)
        return self.tokens, pack(deltas[None]), self.sizes, self.parts

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def member(self, index: int) -> np.ndarray:
        start = self.starts[index]
        return self.members[start : start + self.sizes[index]]

    def only(self, indices: np.ndarray) -> TokenGroup:
        """Return a group of the selected members, keeping the full token union."""
        members = self.members[concat_ranges(self.starts[indices], self.sizes[indices])]
        return TokenGroup(
            self.tokens, members, self.sizes[indices], self.parts[indices]
        )

    def overlaps(self, token_mask: np.ndarray) -> np.ndarray:
        """Count each member's tokens that are selected by ``token_mask``, a mask over the union."""
        return np.add.reduceat(token_mask[self.members], self.starts, dtype=np.int64)

    def holding(self, tokens: np.ndarray) -> np.ndarray:
        """Return a mask of the union's tokens that also appear in ``tokens``, which must be sorted."""
        return (
            tokens.take(np.searchsorted(tokens, self.tokens), mode="clip")
            == self.tokens
        )

    def linked_parts(self, threshold: Fraction) -> Iterator[list[int]]:
        """Yield the member indices of each connected component. Only unvisited members are searched for neighbors."""
        unvisited = np.arange(len(self.sizes))
        while len(unvisited):
            component = [unvisited[0]]
            unvisited = unvisited[1:]
            for index in component:
                if not len(unvisited):
                    break
                token_mask = np.zeros(len(self.tokens), bool)
                token_mask[self.member(index)] = True
                is_similar = meets_jaccard_threshold(
                    self.only(unvisited).overlaps(token_mask),
                    self.sizes[index],
                    self.sizes[unvisited],
                    threshold,
                )
                component.extend(unvisited[is_similar])
                unvisited = unvisited[~is_similar]
            yield component

    def rarest(
        self, group_counts: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the prefix-filter tokens: those that could be the rarest a member shares with a match in another group.

        ``group_counts`` is the number of groups containing each token. Such a match lacks all of the member's rarer
        tokens, which bounds its size. Also returns that bound for each token, and whether it allows a match at
        least as large as the member.
        """
        max_match_sizes = np.zeros(len(self.tokens), np.int64)
        allows_same_size = np.zeros(len(self.tokens), bool)
        for token_indices, size in zip(
            np.split(self.members, self.starts[1:]), self.sizes.tolist()
        ):
            prefix = token_indices[
                np.argsort(group_counts[token_indices], kind="stable")[
                    : size - ceil(size * threshold) + 1
                ]
            ]
            max_overlaps = size - np.arange(len(prefix))
            size_bounds = (
                max_overlaps
                * (threshold.numerator + threshold.denominator)
                // threshold.numerator
                - size
            )
            max_match_sizes[prefix] = np.maximum(max_match_sizes[prefix], size_bounds)
            allows_same_size[prefix] |= size_bounds >= size
        is_candidate = (max_match_sizes > 0) & (group_counts > 1)
        return (
            self.tokens[is_candidate],
            max_match_sizes[is_candidate],
            allows_same_size[is_candidate],
        )

    def links(self, other: TokenGroup, threshold: Fraction) -> set[tuple[int, int]]:
        """Return the pairs of component labels, from this group and ``other``, that share a similarity edge.

        A member is compared with the sets in ``other`` only if its overlap with their union could meet the threshold.
        """
        shared_mask = self.holding(other.tokens)
        candidates = self._promising(shared_mask, other, threshold)
        if not len(candidates.sizes):
            return set()
        other_shared_mask = other.holding(self.tokens)
        other_candidates = other._promising(other_shared_mask, candidates, threshold)
        overlaps = (
            candidates._incidence(shared_mask)
            @ other_candidates._incidence(other_shared_mask).T
        ).astype(np.int64)
        indices, other_indices = np.nonzero(
            meets_jaccard_threshold(
                overlaps, candidates.sizes[:, None], other_candidates.sizes, threshold
            )
        )
        n_others = len(other_candidates.parts)
        pair_keys = np.unique(
            candidates._leaders()[indices] * n_others
            + other_candidates._leaders()[other_indices]
        )
        return set(
            zip(
                candidates.parts[pair_keys // n_others].tolist(),
                other_candidates.parts[pair_keys % n_others].tolist(),
            )
        )

    def _promising(
        self, shared_mask: np.ndarray, other: TokenGroup, threshold: Fraction
    ) -> TokenGroup:
        """Return the members that could meet the threshold if one set in ``other`` contained all their shared tokens."""
        max_overlaps = self.overlaps(shared_mask)
        return self.only(
            np.flatnonzero(
                meets_jaccard_threshold(
                    max_overlaps,
                    self.sizes,
                    np.maximum(max_overlaps, other.sizes.min()),
                    threshold,
                )
            )
        )

    def _incidence(self, shared_mask: np.ndarray) -> np.ndarray:
        """Build the 0/1 incidence matrix of members by shared tokens, with a dtype wide enough for exact counts."""
        n_shared = np.count_nonzero(shared_mask)
        is_shared = shared_mask[self.members]
        matrix = np.zeros(
            (len(self.sizes), n_shared),
            np.float32 if n_shared < 1 << 24 else np.float64,
        )
        matrix[
            np.repeat(np.arange(len(self.sizes)), self.sizes)[is_shared],
            np.cumsum(shared_mask)[self.members[is_shared]] - 1,
        ] = 1
        return matrix

    def _leaders(self) -> np.ndarray:
        """Map each member to the index of the first member of its component."""
        _, first_indices, inverse = np.unique(
            self.parts, return_index=True, return_inverse=True
        )
        return first_indices[inverse]


def split_cell(
    ids: np.ndarray, sets: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[tuple]:
    """Partition a bounded number of sets into groups, yielding each group's member ids and :class:`TokenGroup`.

    Each connected component is labelled with its minimum id. A large component gets its own group, so a single
    edge is enough to match the whole group. The remaining sets are clustered at half the threshold, so that texts
    generated from the same template share one token union even if they are not near-duplicates.
    """
    cell, labels = TokenGroup.of(sets), ids.copy()
    groups, remaining = [], []
    for component in cell.linked_parts(threshold):
        labels[component] = ids[component].min()
        if len(component) > max(len(sets) * LARGE_PART_FRACTION, 1):
            groups.append(component)
        else:
            remaining += component
    remaining = np.array(remaining, np.int64)
    groups += [
        remaining[cluster]
        for cluster in cell.only(remaining).linked_parts(threshold / 2)
    ]
    return (
        (ids[group], TokenGroup.of([sets[i] for i in group], labels[group]))
        for group in groups
    )
