"""Tests for global ordering across partitions and keyset pagination without skipped or duplicate rows."""

from __future__ import annotations

import random

import pytest

from beaconry.operators.ordering import SortKey, after, with_row_number
from beaconry.plans import catalog
from beaconry.storage.scratch import stage
from tests.support import at, configured, table, to_sorted_tuples

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_skewed_sort_key_is_split_across_tasks(spark):
    stations_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, NULL, 'DE') AS iso2", "-id AS name"
    )
    partition_sizes = []

    def record_sizes_and_stage(df):
        partition_sizes.extend(
            df.selectExpr("spark_partition_id() AS task", "seq")
            .groupBy("task")
            .count()
            .collect()
        )
        return stage(df)

    with configured(spark, NO_COALESCE_SETTINGS):
        numbered_df = with_row_number(
            stations_df,
            [SortKey("iso2").order, SortKey("name").order],
            keep=record_sizes_and_stage,
        )
    expected = sorted(
        to_sorted_tuples(stations_df), key=lambda row: (row[0] is None, row[1])
    )
    assert to_sorted_tuples(numbered_df, "seq", "iso2", "name") == [
        (seq, *row) for seq, row in enumerate(expected, 1)
    ]
    assert max(count for _, count in partition_sizes) < 30_000 / 4


@pytest.mark.parametrize("descending", [False, True])
def test_null_is_greater_than_any_value(spark, descending):
    rows = [(letter, number) for letter in ("B", "a", None) for number in (1, 2, None)]
    keys = [SortKey("letter", descending), SortKey("number", descending)]
    expected = rows[::-1] if descending else rows
    numbered_df = with_row_number(
        table(spark, "letter string, number int", rows), [key.order for key in keys]
    )
    predicates = (
        after(keys, row).eqNullSafe(True).alias(f"after_{i}")
        for i, row in enumerate(expected)
    )
    assert to_sorted_tuples(
        numbered_df.select("seq", "letter", "number", *predicates)
    ) == [(i + 1, *row, *(j < i for j in range(9))) for i, row in enumerate(expected)]


def test_pagination_continues_across_refresh(spark, run_at, monkeypatch):
    monkeypatch.setattr("beaconry.plans.listings.SIGNPOSTS", 6)
    listing = catalog.LISTINGS["receivers_joined"]
    rng = random.Random(5)
    names = [prefix + digit for prefix in "aAé 𝄞\uffff" for digit in "0123456789"]
    stations = [(rng.choice(["AT", "DE", "DE", None]), name) for name in names]

    def publish(rows: list[tuple]) -> None:
        run_at().stored(catalog.RECEIVERS_JOINED).replace(
            table(spark, "iso2 string, src_call string", rows)
        )
        listing.refresh(run_at())

    def fetch_next_page(seen: list[tuple]) -> list[tuple]:
        return [
            (row.iso2, row.src_call)
            for row in listing.page(run_at(), 7, seen[-1] if seen else None).collect()
        ]

    publish(stations)
    seen = fetch_next_page([])
    publish(
        [
            *(row for row in stations if row != seen[-1]),
            ("AA", "passed"),
            ("ZZ", "ahead"),
        ]
    )
    while page := fetch_next_page(seen):
        assert len(page) == min(7, 61 - len(seen))
        seen += page
    assert seen == sorted(
        [*stations, ("ZZ", "ahead")], key=lambda row: (row[0] is None, row)
    )


def test_collected_timestamp_can_be_used_as_cursor(spark, run_at):
    listing = catalog.LISTINGS["sender_relative_qualities"]
    rows = [(at(days=i // 2), "ab"[i % 2]) for i in range(6)]
    run_at().stored(catalog.SENDER_QUALITIES).replace(
        table(spark, "ts timestamp, src_call string", rows)
    )
    listing.refresh(run_at())
    last_row = listing.page(run_at(), 3).collect()[-1]
    for cursor in ([last_row.ts, last_row.src_call], rows[2]):
        assert (
            to_sorted_tuples(listing.page(run_at(), 2, cursor), "ts", "src_call")
            == rows[3:5]
        )
