"""Integer key-value tables that are too large to broadcast, stored as one bundle per hash shard.

Lookups avoid shuffling the rows that need the values: each requester sends its distinct keys to their
shards and receives the values in response. Even a hot key reaches its shard only once per requester.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from beaconry.llm.bundles import (
    RECORDS_PER_SHARD,
    arrivals,
    unpack_rows,
    gather_bundles,
    scatter_bundles,
    assign_shards,
)
from beaconry.llm.hashing import fold_columns
from beaconry.llm.tasks import Batches


@dataclass(frozen=True)
class LookupRequests:
    """Request rows, each with a destination less than ``destinations`` and bundles, totaling about ``records`` records."""

    rows: DataFrame
    destinations: int
    records: int


def lookup_sharded_values(
    table: DataFrame,
    n_shards: int,
    n_values: int,
    requests: LookupRequests,
    extract_keys: Callable[..., np.ndarray],
) -> DataFrame:
    """Return bundles of values for the keys ``extract_keys`` finds in each requester's matrices, with zeros for missing keys.

    Each shard's matrix holds its key rows followed by ``n_values`` value rows.
    """
    # Replicate a small table that receives many lookups, so that no single task is overloaded.
    n_replicas = requests.records // (2 * n_shards * RECORDS_PER_SHARD) + 1

    def build_requests(batches: Batches) -> Iterator[np.ndarray]:
        for requester, *matrices in unpack_rows(batches):
            keys = extract_keys(*matrices)
            yield np.vstack(
                [
                    assign_shards(keys, n_shards) * n_replicas + requester % n_replicas,
                    np.full(keys.shape[1], requester),
                    keys,
                ]
            )

    def build_responses(batches: Batches) -> Iterator[np.ndarray]:
        for _, shard_data, shard_requests in arrivals(batches, inputs=2):
            if shard_requests is None:
                continue
            values = np.zeros((n_values, shard_requests.shape[1]), np.int64)
            if shard_data is not None:
                indices = pd.Index(fold_columns(shard_data[:-n_values])).get_indexer(
                    fold_columns(shard_requests[2:])
                )
                values = shard_data[-n_values:].take(indices, axis=1) * (indices >= 0)
            yield np.vstack([shard_requests[1], shard_requests[0], values])

    replicated = table.selectExpr(
        f"explode(sequence(destination * {n_replicas}, (destination + 1) * {n_replicas} - 1))",
        "bundle",
    )
    return scatter_bundles(
        gather_bundles(
            replicated,
            scatter_bundles(requests.rows, build_requests, n_shards * n_replicas),
        ),
        build_responses,
        requests.destinations,
    )


def values_in_shard_order(responses: np.ndarray) -> np.ndarray:
    """Return the response value rows for a requester whose keys were sorted by shard."""
    return responses[2:].take(np.argsort(responses[1], kind="stable"), axis=1)


def values_in_key_order(
    responses: np.ndarray, keys: np.ndarray, n_shards: int
) -> np.ndarray:
    """Return a requester's response value rows, reordered to match ``keys``."""
    shard_order = np.argsort(
        assign_shards(keys, n_shards).astype(np.min_scalar_type(n_shards)),
        kind="stable",
    )
    inverse_order = np.empty_like(shard_order)
    inverse_order[shard_order] = np.arange(len(shard_order))
    return values_in_shard_order(responses).take(inverse_order, axis=1)
