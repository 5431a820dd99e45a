"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, "LES3", 2021).

1. Deduplicate identical sets, and prune sets with too many tokens that occur in no other set.
2. Partition the rest by MinHash into cells of bounded size, and split each cell into groups of similar sets.
   Sets are linked if they meet the similarity threshold, which members of a group need not do. A connected
   component within a cell is called a part.
3. Store each group's token union. Together these form the matrix that maps tokens to the groups containing them.
4. Treat groups whose rarest tokens overlap as candidates. A set's overlap with a group's union bounds its
   similarity to all members, and members are compared only for groups that pass this bound.

One link is enough to connect two parts, so groups known to be connected are never compared. This keeps the work
linear for a huge cluster of near duplicates. Templated texts that fall just below the threshold and have no rare
token cannot be pruned; they take one matrix product per pair of groups. Shingles and sets are compared by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from beaconry.llm.bundles import (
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
    document_key,
    hint_hash_join,
    select_keyed_texts,
)
from beaconry.llm.tasks import Batches, map_batches, split_text_batches
from beaconry.llm.token_groups import (
    GROUP_FIELDS,
    TokenGroup,
    set_ids,
    shingle_sets,
    split_cell,
)
from beaconry.operators.components import connected_components
from beaconry.operators.relational import aggregate, unique_column_name, skew_join
from beaconry.storage.scratch import Stage, stage, staging_area

# Approximate limits on the number of tokens and sets per cell.
CELL_TOKENS = 1 << 17
CELL_SETS = 256
# A group is replicated once per bucket of roughly this many candidate groups.
LOT_GROUPS = 64
# Sentinel owner id for a token that occurs in more than one set.
MULTIPLE_OWNERS = 0


def near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_shingles``, and the ``component_id`` and ``component_size`` of each document's near-duplicate cluster.

    Words are split on ASCII whitespace, with A-Z lowercased. A text's shingle set contains its distinct
    ``width``-word sequences, or a single shingle if it has fewer words. Two documents are linked if the Jaccard
    similarity of their sets is at least ``threshold``. A connected component's id is its smallest ``doc_id``.

    Null texts and texts without words never match. Long texts are not truncated. Duplicate rows count as one document.
    """
    column_names = ("n_shingles", "component_size")
    return join_results(
        docs,
        _find_duplicate_components(docs, width, threshold),
        lambda result: {
            "component_id": result["first"]["id"],
            **{name: result[name] for name in column_names},
        },
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row for the first document in each :func:`near_duplicates` component, preserving the input schema."""
    key_col = unique_column_name("key", docs)
    canonical_keys = (
        _find_duplicate_components(docs, width, threshold)
        .filter("doc = first")
        .select(col("doc").alias(key_col))
    )
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col, "semi")
        .drop(key_col)
    )


def _find_duplicate_components(
    docs: DataFrame, width: int, threshold: float
) -> DataFrame:
    if not (0 < threshold <= 1 and width > 0):
        raise ValueError("threshold must lie in (0, 1] and width be positive")
    threshold = Fraction(threshold).limit_denominator(10**6)
    texts = select_keyed_texts(docs)
    with staging_area(docs.sparkSession) as keep:
        schema = f"doc {KEY_TYPE}, set_id long, size long, minhash long"
        doc_summaries = keep(
            map_batches(
                texts, partial(_summarize_shingle_sets, width), schema
            ).distinct()
        )
        non_empty_docs = doc_summaries.filter("size > 0")
        sets = keep(
            aggregate(
                non_empty_docs,
                ["set_id", "size", "minhash"],
                "min(doc) AS doc",
                "count(*) AS copies",
            )
        )
        groups = _build_token_groups(
            texts,
            keep(_filter_by_overlap_bound(texts, sets, width, threshold)),
            width,
            threshold,
            keep,
        )
        components = connected_components(
            _find_group_edges(groups, threshold, keep)
        ).toDF("part", "component")

        parts = groups.selectExpr(
            "inline(arrays_zip(set_ids, parts)) AS (set_id, part)"
        ).join(components, "part", "left")
        labelled_sets = keep(
            sets.join(parts, "set_id", "left").withColumn(
                "component", coalesce("component", "part", "set_id")
            )
        )
        component_stats = aggregate(
            labelled_sets, ["component"], "min(doc) AS first", "sum(copies) AS total"
        )
        stats_by_set = skew_join(
            labelled_sets, component_stats, ["component"], "inner"
        ).select("set_id", "first", "total")
        return stage(
            skew_join(doc_summaries, stats_by_set, ["set_id"]).selectExpr(
                "doc",
                "size AS n_shingles",
                "coalesce(first, doc) AS first",
                "coalesce(total, 1) AS component_size",
            )
        )


def _summarize_shingle_sets(width: int, batches: Batches) -> Iterator[tuple]:
    for batch in split_text_batches(batches):
        token_sets = shingle_sets(batch["text"], width)
        yield batch["doc"], set_ids(token_sets), list(map(len, token_sets)), [
            tokens[0] if len(tokens) else 0 for tokens in token_sets
        ]


def _filter_by_overlap_bound(
    texts: DataFrame, sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Keep the sets that pass the overlap bound against the union of all other sets.

    A set is pruned if more than 1 - threshold of its tokens are unique to it. Sampling three times that
    fraction of the hash range finds nearly all such sets, and never prunes one that has a match.
    """
    sample_fraction = min(3 * (1 - threshold), 1)
    n_tokens = sets.selectExpr("sum(size * copies)").first()[0] or 0
    n_shards = choose_shard_count(texts.sparkSession, int(n_tokens * sample_fraction))

    def resolve_token_owners(
        tokens: np.ndarray, owners: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        tokens, inverse = distinct(tokens[None])
        token_owners = reduce_by_key(np.minimum, inverse, owners)
        token_owners[inverse[token_owners[inverse] != owners]] = MULTIPLE_OWNERS
        return tokens, token_owners

    def emit_sampled_tokens(batches: Batches) -> Iterator[np.ndarray]:
        for batch in split_text_batches(batches):
            token_sets = shingle_sets(batch["text"], width)
            tokens = np.concatenate(token_sets)
            owners = np.repeat(set_ids(token_sets), list(map(len, token_sets)))
            is_sampled = (tokens & 0xFFFF) < int(sample_fraction * 0x10000)
            tokens, owners = resolve_token_owners(
                tokens[is_sampled], owners[is_sampled]
            )
            yield np.vstack([assign_shards(tokens, n_shards), tokens, owners])

    def count_exclusive_tokens(batches: Batches) -> Iterator[np.ndarray]:
        for _, (_, tokens, owners) in arrivals(batches):
            _, owners = resolve_token_owners(tokens, owners)
            owners, inverse = distinct(owners[None, owners != MULTIPLE_OWNERS])
            yield np.vstack(
                [assign_shards(owners, n_shards), owners, np.bincount(inverse)]
            )

    def sum_partial_counts(batches: Batches) -> Iterator[tuple]:
        for _, (_, owners, counts) in arrivals(batches):
            (owners,), inverse = distinct(owners[None])
            yield owners, reduce_by_key(np.add, inverse, counts)

    by_token = gather_bundles(
        scatter_bundles(texts.select("text"), emit_sampled_tokens, n_shards)
    )
    exclusive_counts = map_batches(
        gather_bundles(scatter_bundles(by_token, count_exclusive_tokens, n_shards)),
        sum_partial_counts,
        "set_id long, private long",
    )
    return sets.join(exclusive_counts, "set_id", "left").filter(
        f"(size - coalesce(private, 0)) * {threshold.denominator} >= size * {threshold.numerator}"
    )


def _build_token_groups(
    texts: DataFrame, sets: DataFrame, width: int, threshold: Fraction, keep: Stage
) -> DataFrame:
    """Return one row per group, with its ``group_id``, member ``set_ids`` and :class:`TokenGroup` fields."""
    cell_counts = aggregate(
        sets,
        ["minhash"],
        f"ceil(greatest(sum(size) / {CELL_TOKENS}, count(*) / {CELL_SETS})) AS n",
    )
    cells = skew_join(sets, cell_counts, ["minhash"], "inner").selectExpr(
        "doc", "xxhash64(minhash, pmod(set_id, n)) AS cell"
    )
    by_cell = (
        texts.join(hint_hash_join(cells), "doc")
        .select("cell", "text")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )

    def iter_members(batches: Batches) -> Iterator[tuple]:
        for batch in split_text_batches(batches):
            token_sets = shingle_sets(batch["text"], width)
            yield from zip(
                batch["cell"].to_pylist(), set_ids(token_sets).tolist(), token_sets
            )

    def split_cells(batches: Batches) -> Iterator[zip]:
        rows, n_tokens = [], 0
        for _, cell in groupby(iter_members(batches), key=lambda member: member[0]):
            ids, token_sets = zip(
                *{set_id: tokens for _, set_id, tokens in cell}.items()
            )
            for member_ids, group in split_cell(np.array(ids), token_sets, threshold):
                rows.append((member_ids.min(), member_ids, *group.stored()))
                n_tokens += len(group.members)
            if n_tokens >= CELL_TOKENS:
                yield zip(*rows)
                rows, n_tokens = [], 0
        if rows:
            yield zip(*rows)

    return keep(
        map_batches(
            by_cell, split_cells, f"group_id long, set_ids array<long>, {GROUP_FIELDS}"
        )
    )


def _find_group_edges(groups: DataFrame, threshold: Fraction, keep: Stage) -> DataFrame:
    """Return enough edges (``a``, ``b``) between parts to connect all parts that contain linked sets."""
    matrix = groups.selectExpr("explode(tokens) AS token", "group_id")
    token_counts = aggregate(matrix, ["token"], "count(*) AS n_groups").filter(
        "n_groups > 1"
    )
    shared_tokens = aggregate(
        skew_join(matrix, token_counts, ["token"], "inner"),
        ["group_id"],
        "collect_list(struct(token, n_groups)) AS shared",
    )
    groups_with_counts = groups.select(
        "group_id", struct(*TokenGroup._fields).alias("group")
    ).join(shared_tokens, "group_id")
    rarest_fields = "token array<long>, reach array<long>, upwards array<boolean>"
    schema = f"group_id long, group struct<{GROUP_FIELDS}>, {rarest_fields}"
    groups = keep(
        map_batches(groups_with_counts, partial(_with_rarest_tokens, threshold), schema)
    ).selectExpr(
        "group_id",
        "group",
        "arrays_zip(token, reach, upwards) AS rarest",
        "array_min(group.sizes) AS smallest",
        "struct(size(group.sizes) AS n_sets, group_id) AS weight",
        "array_max(group.parts) = group_id AS connected",
    )

    # First compare each group with its hub, the largest connected group that shares a rare token with it.
    # Groups that are fully linked to the same hub need not be compared with each other.
    weighted_tokens = groups.selectExpr(
        "inline(rarest)", "group_id", "weight", "connected"
    ).filter("upwards")
    hubs = aggregate(
        weighted_tokens.filter("connected"), ["token"], "max(weight) AS hub"
    )
    hub_candidates = skew_join(
        weighted_tokens.select("token", "group_id"), hubs, ["token"], "inner"
    )
    hub_pairs = aggregate(
        hub_candidates, ["group_id AS a"], "max(hub).group_id AS b"
    ).filter("a <> b")
    hub_edges = keep(_linked_parts(keep(hub_pairs), groups, threshold))
    hub_assignments = hub_edges.filter("wholly").selectExpr("a AS group_id", "b AS hub")
    clusters = groups.join(hub_assignments, "group_id", "left").selectExpr(
        "*", "coalesce(hub, group_id) AS family"
    )

    postings = clusters.selectExpr(
        "inline(rarest)", "weight AS b", "family", "smallest"
    )
    probes = postings.filter("upwards").selectExpr(
        "token", "b AS a", "struct(family, smallest, reach) AS own"
    )
    cluster_bounds = aggregate(
        postings,
        ["token", "family"],
        "min(smallest) AS smallest",
        "max(reach) AS reach",
    )
    size_filter = "smallest <= own.reach AND own.smallest <= reach"
    cross_cluster_matches = skew_join(
        probes, cluster_bounds, ["token"], "inner"
    ).filter(f"family <> own.family AND {size_filter}")
    pairs = skew_join(
        cross_cluster_matches.drop("smallest", "reach"),
        postings,
        ["token", "family"],
        "inner",
    ).filter(size_filter)
    pairs = pairs.selectExpr(
        "least(a, b).group_id AS a", "greatest(a, b).group_id AS b"
    ).distinct()
    return hub_edges.union(keep(_linked_parts(keep(pairs), groups, threshold))).select(
        "a", "b"
    )


def _with_rarest_tokens(threshold: Fraction, batches: Batches) -> Iterator[tuple]:
    """Yield the groups that may have a match, each with the output of :meth:`TokenGroup.rarest`."""
    for batch in batches:
        results = []
        for group_struct, shared_tokens in zip(batch["group"], batch["shared"]):
            group = TokenGroup.from_arrow(group_struct)
            tokens, counts = (
                column.to_numpy() for column in shared_tokens.values.flatten()
            )
            n_groups = np.ones(len(group.tokens), np.int64)
            n_groups[np.searchsorted(group.tokens, tokens)] = counts
            results.append(group.rarest(n_groups, threshold))
        if indices := [i for i, (tokens, _, _) in enumerate(results) if len(tokens)]:
            yield *batch.select(["group_id", "group"]).take(indices).columns, *zip(
                *(results[i] for i in indices)
            )


def _linked_parts(
    pairs: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the linked parts of each group pair (``a``, ``b``). ``wholly`` is true if all parts of ``a`` are linked.

    The probe groups ``a`` are bucketed by their build group ``b``, which is shuffled only once per bucket and
    sorted ahead of them.
    """
    group_data = groups.select("group_id", "group")
    bucket_counts = aggregate(pairs, ["b"], f"ceil(count(*) / {LOT_GROUPS}) AS n")
    build_side = group_data.toDF("b", "group").join(hint_hash_join(bucket_counts), "b")
    probe_side = skew_join(
        skew_join(pairs, bucket_counts, ["b"], "inner"),
        hint_hash_join(group_data.toDF("a", "group")),
        ["a"],
        "inner",
    )
    buckets = probe_side.selectExpr(
        "b", "pmod(a, n) AS lot", "true AS is_guest", "group"
    ).union(
        build_side.selectExpr("b", "explode(sequence(0L, n - 1))", "false", "group")
    )

    def compare_groups(batches: Batches) -> Iterator[zip]:
        for batch in batches:
            edges = []
            for is_probe, group in zip(
                batch["is_guest"].to_pylist(),
                map(TokenGroup.from_arrow, batch["group"]),
            ):
                if not is_probe:
                    build_group = group
                elif links := group.links(build_group, threshold):
                    all_parts_linked = {part for part, _ in links}.issuperset(
                        group.parts.tolist()
                    )
                    edges += [(*link, all_parts_linked) for link in links]
            if edges:
                yield zip(*edges)

    sorted_buckets = buckets.repartition("b", "lot").sortWithinPartitions(
        "b", "lot", "is_guest"
    )
    return map_batches(sorted_buckets, compare_groups, "a long, b long, wholly boolean")
