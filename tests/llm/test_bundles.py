"""Tests for word hashing, matrix serialization and bundle shuffling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from beaconry.llm import bundles
from beaconry.llm.hashing import hash_words
from beaconry.llm.shard_tables import (
    LookupRequests,
    values_in_key_order,
    lookup_sharded_values,
)
from beaconry.llm.tasks import map_batches
from tests.llm.corpus import split_words


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b" * 7, "c" * 31, "\0", "é", " ", "\r"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_hashes_match_iff_words_match_in_sliced_array(texts):
    hashes, offsets = hash_words(pa.array(["cut off", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@given(arrays(np.int64, st.tuples(st.integers(1, 4), st.integers(1, 30))))
def test_pack_unpack_round_trip(matrix):
    assert np.array_equal(bundles.unpack_bundle(bundles.pack(matrix)), matrix)


def test_multi_stage_shuffle_reaches_all_destinations_and_preserves_order(spark):
    n_destinations = 3 * bundles.FAN_OUT

    def generate_records(batches):
        for batch in batches:
            for source in batch["id"].to_pylist():
                values = np.arange(2 * n_destinations)
                yield np.stack(
                    [values % n_destinations, np.full_like(values, source), values]
                )

    def sort_by_source(batches):
        for destination, (_, sources, values) in bundles.arrivals(batches):
            yield [destination], [values[np.argsort(sources, kind="stable")]]

    scattered_df = bundles.scatter_bundles(
        spark.range(2), generate_records, n_destinations
    )
    gathered_df = map_batches(
        bundles.gather_bundles(scattered_df), sort_by_source, "n long, got array<long>"
    )
    assert dict(gathered_df.collect()) == {
        n: [n, n + n_destinations] * 2 for n in range(n_destinations)
    }


def test_replicated_small_table_serves_large_corpus_lookups(spark):
    keys = np.arange(50)[None]
    entries = np.vstack([keys, keys**2])[:, :40]
    shards = [
        (n, bundles.pack(entries[:, bundles.assign_shards(entries[:1], 2) == n]))
        for n in range(2)
    ]
    requests_df = spark.createDataFrame(
        [(n, bundles.pack(keys)) for n in range(5)], bundles.BUNDLE_SCHEMA
    )
    requests = LookupRequests(
        requests_df, destinations=5, records=10 * bundles.RECORDS_PER_SHARD
    )
    responses = lookup_sharded_values(
        spark.createDataFrame(shards, bundles.BUNDLE_SCHEMA),
        2,
        1,
        requests,
        lambda x: x,
    ).collect()
    for requester in range(5):
        received = np.hstack(
            [
                bundles.unpack_bundle(bundle)
                for destination, bundle in responses
                if destination == requester
            ]
        )
        assert values_in_key_order(received, keys, 2).tolist() == [
            [n * n * (n < 40) for n in range(50)]
        ]
