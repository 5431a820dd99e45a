"""Connected components of a graph of any size.

Randomised contraction (Boegeholz, Brand and Todor, "In-database connected component analysis",
2020) runs until no edges remain, which takes a logarithmic number of iterations even on long
chains. Each batch of edges is contracted locally before the shuffle, which eliminates most of
those iterations and limits a high-degree node to one row per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beaconry.operators.relational import aggregate, skew_join
from beaconry.storage.scratch import materialize, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, identified by an arbitrary member.

    Edges are undirected, with endpoint columns ``a`` and ``b`` that are both numeric or both strings.
    """
    contractions = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        leaders = _leaders(edges, seed=len(contractions))
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            edges = skew_join(
                edges, leaders.withColumnRenamed("node", endpoint), [endpoint], "inner"
            )
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = _normalize_edges(edges)
    if not contractions:
        return edges.toDF("node", "component")

    labels = contractions.pop().toDF("node", "component")
    for leaders in reversed(contractions):
        labels = skew_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"]
        ).selectExpr("node", "coalesce(component, leader) AS component")
    return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the lowest-hash node it is connected to within any single batch."""

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[endpoints.indices.to_numpy()] = np.concatenate(
                [batch["lot_a"], batch["lot_b"]]
            )
            order = np.argsort(hashes)
            a, b = np.argsort(order)[endpoints.indices.to_numpy()].reshape(2, -1)
            root = np.arange(len(order))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            nodes = endpoints.dictionary.take(order)
            yield pa.record_batch(
                [nodes, hashes[order][root], nodes.take(root)],
                names=["node", "lot", "id"],
            )

    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS lot_a", f"xxhash64({seed}, b) AS lot_b"
    )
    local_leaders = hashed_edges.mapInArrow(
        find_local_leaders, f"node {node_type}, lot bigint, id {node_type}"
    )
    # A checkpoint would inherit the planner's size estimate, which is cubed on each iteration until planning takes hours.
    return stage(
        aggregate(local_leaders, ["node"], "min(struct(lot, id)).id AS leader")
    )
