"""A z-fast trie for one batch of paths (Belazzougui, Boldi and Vigna, "Dynamic z-fast tries", 2010).

A path is a list of prefix hashes, starting with the empty prefix. Non-branching chains are compacted
into one node, and each node is indexed by its handle: the hash at the depth on its edge that has the most
trailing zero bits. A binary search over these two-fattest depths finds where a path exits the trie
in a logarithmic number of lookups, without a node-by-node traversal.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, field

Path = Sequence[int]


def two_fattest(low: int, high: int) -> int:
    """Return the integer in ``(low, high]`` with the most trailing zero bits."""
    return high & (-1 << (low ^ high).bit_length() - 1)


@dataclass(eq=False, slots=True)
class Node:
    """A compacted node covering the prefixes of the path ``witness`` below ``parent`` and down to ``depth``.

    ``ends`` holds entries for the paths that terminate at this node.
    """

    witness: Path
    depth: int
    parent: Node | None = None
    children: dict[int, Node] = field(default_factory=dict)
    ends: list = field(default_factory=list)


class ZFastTrie:
    """A trie of paths that start with the same ``root_hash``."""

    def __init__(self, root_hash: int):
        self.root = Node([root_hash], 0)
        self._by_handle: dict[int, Node] = {}

    def locate(self, path: Path) -> tuple[Node, int]:
        """Return a path's exit node and the depth of its longest matching prefix."""
        node, high = self.root, len(path) - 1
        while node.depth < high:
            probe_depth = two_fattest(node.depth, high)
            if matched_node := self._by_handle.get(path[probe_depth]):
                node = matched_node
            else:
                high = probe_depth - 1
        # The search stops at the parent if the path diverges from the exit node's edge above its handle.
        if node.depth + 1 < len(path):
            node = node.children.get(path[node.depth + 1], node)
        depths = range(min(node.depth + 1, len(path)))
        return (
            node,
            bisect_left(
                depths, True, key=lambda depth: path[depth] != node.witness[depth]
            )
            - 1,
        )

    def insert(self, path: Path) -> Node:
        """Insert a path and return its terminal node. Requires at most one edge split and one new leaf."""
        node, depth = self.locate(path)
        if depth < node.depth:
            node, child = self._hang(Node(node.witness, depth), node.parent), node
            self._hang(child, node)
        return (
            node
            if depth == len(path) - 1
            else self._hang(Node(path, len(path) - 1), node)
        )

    def bottom_up(self) -> list[Node]:
        """Return all nodes, with children before their parents."""
        return sorted(
            [*self._by_handle.values(), self.root], key=lambda node: -node.depth
        )

    def _hang(self, node: Node, parent: Node) -> Node:
        """Attach ``node`` to ``parent`` and index it by its handle.

        When an edge is split, one half inherits its handle, so the index never has stale entries.
        """
        node.parent = parent
        parent.children[node.witness[parent.depth + 1]] = node
        self._by_handle[node.witness[two_fattest(parent.depth, node.depth)]] = node
        return node
