"""Build a prefix trie over conversation turns and compute the savings from deduplicating shared prefixes.

A prefix's ID is the sum of its (turn, depth) hashes, which avoids a sequential pass over a whole conversation.
Conversations are split into segments of bounded length, and segments are grouped into batches of bounded size that
keep subtrees together where they fit. A task inserts a batch into z-fast tries (:mod:`beaconry.llm.zfast`) and
expands their edges into one row per prefix. A prefix shared by several batches, such as a common system
prompt, is finalized by the last of them, so per-batch statistics can simply be summed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal
from itertools import accumulate, batched, groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, octet_length

from beaconry.llm.conversations import index_turns, with_depth
from beaconry.llm.documents import hint_hash_join, text
from beaconry.llm.tasks import RESULT_ROWS, Batches, map_batches, iter_rows
from beaconry.llm.zfast import Node, ZFastTrie
from beaconry.operators.ordering import with_row_number
from beaconry.operators.relational import (
    ROWS_PER_TASK,
    aggregate,
    skew_join,
    rows_per_chunk,
    union_all,
)
from beaconry.operators.sequences import running_total
from beaconry.storage.scratch import Stage, stage, staging_area

SEGMENT_TURNS = 64
BATCH_SEGMENTS = 20_000

# Turn hashes are 92 bits wide, so the sum of ten billion of them still fits in a decimal.
_HEX_DIGITS = 23
_NODE = "decimal(38, 0)"
_PART_SCHEMA = f"""node {_NODE}, parent {_NODE}, depth long, conv_id long,
    n_convs long, n_leaves long, saved_bytes long, n_children long"""
# Every segment after the first starts at the last node of the previous segment, where that node is counted.
_IS_SEGMENT_BOUNDARY = "(parent IS NULL AND depth > 0)"


class PrefixTrie(NamedTuple):
    """The trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    ends: DataFrame


class Segment(NamedTuple):
    """Hashes and sizes of a run of turns that starts after depth ``top``, following the prefix ``anchor``.

    A segment carries the statistics of the deeper subtrees in which its conversation has the smallest ID.
    Each batch also receives the first segment of the next batch as a lookahead, flagged with ``is_next``.
    """

    batch: int
    is_next: bool
    conv_id: int | None
    top: int
    anchor: Decimal
    hashes: str
    sizes: list[int]
    goes_on: bool
    leaves_below: int
    saved_below: int

    def path(self) -> list[int]:
        hex_hashes = (
            self.hashes[i : i + _HEX_DIGITS]
            for i in range(0, len(self.hashes), _HEX_DIGITS)
        )
        return list(
            accumulate(
                (int(hex_hash, 16) for hex_hash in hex_hashes), initial=int(self.anchor)
            )
        )


class Subtree(NamedTuple):
    first: Segment
    n_convs: int
    n_leaves: int
    saved_bytes: int


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    segment_turns: int = SEGMENT_TURNS,
    batch_segments: int = BATCH_SEGMENTS,
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix, compared by role and text.

    Each node has its ID ``node``, its ``parent`` ID, its ``depth``, the smallest ``conv_id`` sharing the prefix, the
    parent's equivalent ``parent_conv_id``, ``n_convs`` and ``n_children``. Over its subtree, including the node itself,
    ``n_leaves`` counts the leaves and ``saved_bytes`` the UTF-8 bytes saved by storing each node's text only once.
    The root has depth 0 and no parent. ``conv_ids`` may list conversations without turns, which end at the root.

    Conversations and texts may have any length and any proportion of duplicates. Duplicate rows are treated as
    consecutive turns, and extra columns are ignored. With no conversations the trie is empty and has no root.
    See :mod:`beaconry.llm.conversations` for null ordering and tie-breaking.
    """
    if min(segment_turns, batch_segments) < 1:
        raise ValueError("sizes must be positive")
    with staging_area(turns.sparkSession) as materialize:
        segments = materialize(
            _build_segments(turns, conv_ids, segment_turns, materialize)
        )
        is_multi_segment = col("goes_on") | (col("top") > 0)
        if not segments.filter(is_multi_segment).isEmpty():
            linked_segments = _with_subtree_stats(
                materialize(_with_anchors(segments.filter(is_multi_segment))),
                batch_segments,
                materialize,
            )
            segments = segments.filter(~is_multi_segment).unionByName(
                materialize(linked_segments)
            )

        stat_exprs = (
            f"sum(IF({_IS_SEGMENT_BOUNDARY}, 0, {name})) AS {name}"
            for name in ("n_convs", "n_leaves", "saved_bytes")
        )
        agg_exprs = (
            "max(parent) AS parent",
            _min_conv_id_expr(),
            "sum(n_children) AS n_children",
            *stat_exprs,
        )
        nodes = materialize(
            aggregate(
                _build_partial_nodes(segments, batch_segments, materialize),
                ["node", "depth"],
                *agg_exprs,
            )
        )
        parents = nodes.filter("n_children > 0").selectExpr(
            "node AS parent", "conv_id AS parent_conv_id"
        )
        terminal_nodes = segments.filter("NOT goes_on").selectExpr(
            "conv.id AS conv_id", "anchor + total AS node"
        )
        return PrefixTrie(
            stage(skew_join(nodes, hint_hash_join(parents), ["parent"])),
            stage(terminal_nodes),
        )


def _min_conv_id_expr() -> str:
    return "IF(count(conv_id) = count(*), min(conv_id), NULL) AS conv_id"


def _build_segments(
    turns: DataFrame, conv_ids: DataFrame | None, segment_turns: int, materialize: Stage
) -> DataFrame:
    """Split conversations into segments with their hash sum ``total``. Anchors and subtree statistics start at zero."""
    hashed_turns = with_depth(
        index_turns(turns, octet_length(text()).alias("size"), keep=materialize)
    ).selectExpr(
        "*", f"left(sha2(digest || binary(string(depth)), 256), {_HEX_DIGITS}) AS hash"
    )
    decimal_hash = f"CAST(conv(left(hash, 15), 16, 10) AS {_NODE}) * {1 << 32} + bigint(conv(substr(hash, 16), 16, 10))"
    sorted_turns = "sort_array(collect_list(struct(depth, hash, size)))"
    segments = aggregate(
        hashed_turns,
        ["conv", f"(depth - 1) DIV {segment_turns} * {segment_turns} AS top"],
        f"concat_ws('', {sorted_turns}.hash) AS hashes",
        f"{sorted_turns}.size AS sizes",
        f"sum({decimal_hash}) AS total",
        "max(depth) < max(length) AS goes_on",
    )
    if conv_ids is not None:
        first_segment_keys = conv_ids.selectExpr(
            "struct(bigint(conv_id) AS id) AS conv", "0L AS top"
        ).distinct()
        defaults = {
            "hashes": "''",
            "sizes": "array()",
            "total": "0",
            "goes_on": "false",
        }
        segments = segments.join(
            first_segment_keys, ["conv", "top"], "full"
        ).selectExpr(
            "conv",
            "top",
            *(
                f"coalesce({name}, {value}) AS {name}"
                for name, value in defaults.items()
            ),
        )
    return segments.selectExpr(
        "*", f"CAST(0 AS {_NODE}) AS anchor", "0L AS leaves_below", "0L AS saved_below"
    )


def _with_exclusive_prefix_sum(
    segments: DataFrame, output_col: str, value_expr: str, order_by: str
) -> DataFrame:
    """Set ``output_col`` to the sum of ``value_expr`` over the conversation's preceding segments by ``order_by``."""
    packed = segments.selectExpr(
        "conv",
        f"{order_by} AS place",
        f"{value_expr} AS amount",
        "struct(*) AS segment",
    )
    summed = running_total(
        packed, ["conv"], f"place DIV {ROWS_PER_TASK}", ["place"], "amount"
    )
    return summed.select(
        col("segment").withField(output_col, expr("running - amount")).alias("row")
    ).select("row.*")


def _with_anchors(segments: DataFrame) -> DataFrame:
    return _with_exclusive_prefix_sum(segments, "anchor", "total", "top")


def _with_subtree_stats(
    segments: DataFrame, batch_segments: int, materialize: Stage
) -> DataFrame:
    """Assign each segment boundary's subtree statistics to its smallest ``conv_id``, which every ancestor also contains."""
    boundaries = _build_partial_nodes(
        segments.filter("top > 0"), batch_segments, materialize
    ).filter(_IS_SEGMENT_BOUNDARY)
    totals = aggregate(
        boundaries,
        ["node", "depth"],
        _min_conv_id_expr(),
        "sum(n_leaves) AS leaves",
        "sum(saved_bytes) AS saved",
    )
    subtree_stats = totals.selectExpr(
        "struct(conv_id AS id) AS conv", "depth AS top", "leaves", "saved"
    )
    enriched = materialize(
        segments.join(hint_hash_join(subtree_stats), ["conv", "top"], "left").fillna(
            0, ["leaves", "saved"]
        )
    )
    for stat in ("leaves", "saved"):
        enriched = _with_exclusive_prefix_sum(enriched, f"{stat}_below", stat, "-top")
    return enriched.drop("leaves", "saved")


def _build_partial_nodes(
    segments: DataFrame, batch_segments: int, materialize: Stage
) -> DataFrame:
    """Compute each batch's partial aggregates for each node."""
    numbered = with_row_number(
        segments.drop("total"),
        ["anchor", "hashes", "goes_on", "conv"],
        keep=materialize,
    )
    batch_size = rows_per_chunk(numbered, numbered.count(), batch_segments)
    assigned = union_all(
        [
            numbered.selectExpr(
                "*", f"seq DIV {batch_size} AS batch", "false AS is_next"
            ),
            numbered.filter(f"seq % {batch_size} = 0").selectExpr(
                "*", f"seq DIV {batch_size} - 1 AS batch", "true AS is_next"
            ),
        ]
    )
    batches = assigned.withColumn("conv_id", col("conv.id")).select(*Segment._fields)
    return map_batches(
        batches.repartition("batch").sortWithinPartitions("batch"),
        _insert_batches,
        _PART_SCHEMA,
    )


def _insert_batches(batches: Batches) -> Iterator[Iterator[tuple]]:
    groups = groupby(map(Segment._make, iter_rows(batches)), attrgetter("batch"))
    return (
        zip(*rows)
        for rows in batched(
            (row for _, batch in groups for row in _build_batch_rows(batch)),
            RESULT_ROWS,
        )
    )


def _build_batch_rows(segments: Iterable[Segment]) -> Iterator[tuple]:
    tries, deferred_by_anchor = {}, {}
    for segment in segments:
        path = segment.path()
        if segment.is_next:
            deferred_by_anchor[path[0]] = set(path)
        else:
            tries.setdefault(path[0], ZFastTrie(path[0])).insert(path).ends.append(
                segment
            )
    for anchor, trie in tries.items():
        yield from _expand_edges(trie, deferred_by_anchor.get(anchor, set()))


def _expand_edges(trie: ZFastTrie, deferred_ids: set[int]) -> Iterator[tuple]:
    """Yield one row per depth on each edge. Only a node's last batch counts it as a child, a leaf and a stored copy."""
    subtrees: dict[Node, Subtree] = {}
    for node in trie.bottom_up():
        child_subtrees = [subtrees.pop(child) for child in node.children.values()]
        child_subtrees += [
            Subtree(end, 1, end.leaves_below, end.saved_below) for end in node.ends
        ]
        segments, *stats = zip(*child_subtrees)
        first = min(
            segments, key=lambda segment: (segment.conv_id is not None, segment.conv_id)
        )
        n_convs, n_leaves, saved_bytes = map(sum, stats)

        path = node.witness
        n_children = len(node.children.keys() - deferred_ids)
        n_leaves += not (
            node.children
            or path[node.depth] in deferred_ids
            or any(end.goes_on for end in node.ends)
        )
        for depth in range(node.depth, node.parent.depth if node.parent else -1, -1):
            parent = path[depth - 1] if depth else None
            is_finalized = path[depth] not in deferred_ids
            saved_bytes += depth and (n_convs - is_finalized) * first.sizes[depth - 1]
            yield path[
                depth
            ], parent, first.top + depth, first.conv_id, n_convs, n_leaves, saved_bytes, n_children
            n_children = int(is_finalized)
        subtrees[node] = Subtree(first, n_convs, n_leaves, saved_bytes)
