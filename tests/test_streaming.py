"""Streaming jobs match the batch results regardless of delivery order or where they crash."""

from __future__ import annotations

import re
from functools import partial

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from beaconry.functions.time import Span
from beaconry.plans import catalog
from beaconry.plans.warehouse import Warehouse
from beaconry.sources.inputs import read_input_stream
from beaconry.storage.table import WriteConflictError, StoredTable
from beaconry.streaming import rollups
from beaconry.streaming.logbook import follow_logbook
from tests.awkward import mixed
from tests.support import (
    AIRPORT_ROW,
    assert_matches_sql,
    at,
    beacon,
    deliver,
    heartbeat,
    make_landing,
    count_written_rows,
    make_takeoff,
    to_sorted_tuples,
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "in", tmp_path / "store")


@pytest.fixture
def feed(warehouse, tmp_path, fail_once):
    """Run a streaming job once per batch. If ``crash_at`` is set, fail that write on the second batch, then retry."""

    def run(job, input_name, batches, crash_at=None):
        for batch_index, batch in enumerate(batches):
            deliver(tmp_path / "in", input_name, batch)
            stream = read_input_stream(warehouse.spark, warehouse.data_dir, input_name)
            if batch_index == 1 and crash_at:
                fail_once(crash_at)
                with pytest.raises(StreamingQueryException, match="simulated crash"):
                    job(warehouse, stream).awaitTermination()
            job(warehouse, stream).awaitTermination()

    return run


def split_into_out_of_order_batches(
    rows: pa.Table, num_batches: int = 2
) -> list[pa.Table]:
    """Split rows into batches that each span the full time range, so most rows in later batches are weeks late."""
    return [
        rows.take(list(range(start, len(rows), num_batches)))
        for start in range(num_batches)
    ]


def test_micro_batch_rewrites_only_affected_hour_and_daily_rows(warehouse, feed):
    downstream_rollups = [
        rollups.build_downstream_rollup(catalog.STATISTICS_SENDER_15M),
        rollups.records(),
    ]
    job = partial(rollups.follow_positions, followers=downstream_rollups)
    tables = ("positions_5m", "statistics_sender_15m", "records_1d")
    feed(job, "positions", [[beacon(at(hours=hour)) for hour in range(-36, 12)]])
    assert [count_written_rows(warehouse.store, name) for name in tables] == [48, 48, 2]
    feed(job, "positions", [[beacon(at(1))], []])
    assert [count_written_rows(warehouse.store, name) for name in tables] == [49, 49, 3]
    buckets_df = warehouse.read(catalog.POSITIONS_5M, Span(at(0), at(hours=2)))
    assert to_sorted_tuples(buckets_df, "ts", "messages") == [
        (at(0), 2),
        (at(hours=1), 1),
    ]


def test_streaming_and_batch_jobs_do_not_write_to_same_table(warehouse, feed):
    feed(rollups.follow_positions, "positions", [[beacon(at(0))]])
    assert warehouse.refresh(catalog.POSITIONS_5M, catalog.RECORDS) == {"records_1d": 1}
    with pytest.raises(WriteConflictError):
        feed(
            partial(rollups.follow_positions, followers=[rollups.records()]),
            "positions",
            [[]],
        )


def test_newly_added_downstream_rollup_is_backfilled(warehouse, feed):
    feed(rollups.follow_positions, "positions", [[beacon(at(0))]])
    downstream_rollups = [
        rollups.build_downstream_rollup(catalog.STATISTICS_SENDER_15M)
    ]
    feed(
        partial(rollups.follow_positions, followers=downstream_rollups),
        "positions",
        [[beacon(at(days=20))]],
    )
    assert to_sorted_tuples(warehouse.read(catalog.STATISTICS_SENDER_15M), "ts") == [
        (at(0),),
        (at(days=20),),
    ]


def test_running_stream_picks_up_new_files(warehouse, tmp_path):
    deliver(tmp_path / "in", "statuses", [heartbeat(at(0))])
    stream = read_input_stream(warehouse.spark, warehouse.data_dir, "statuses")
    query = rollups.follow_availability(warehouse, stream, every="1 second")
    try:
        query.processAllAvailable()
        deliver(tmp_path / "in", "statuses", [heartbeat(at(hours=1))])
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(
        warehouse.read(catalog.ONLINE_RECEIVER_1D), "messages", "buckets_5m"
    ) == [(2, 2)]


def test_logbook_matches_sql_with_out_of_order_delivery(warehouse, feed, tmp_path):
    deliver(tmp_path / "in", "openaip_import", mixed("openaip_import"))
    feed(
        follow_logbook,
        "positions",
        split_into_out_of_order_batches(mixed("positions")),
        crash_at="takeoffs",
    )
    for table in (catalog.TAKEOFF_EVENTS, catalog.LOGBOOK):
        assert_matches_sql(warehouse.read(table), table.name, warehouse.data_dir)


def test_late_beacon_from_previous_hour_retracts_takeoff(warehouse, feed, tmp_path):
    deliver(tmp_path / "in", "openaip_import", [AIRPORT_ROW])
    feed(
        follow_logbook,
        "positions",
        [[beacon(at(5), speed=25), beacon(at(15), speed=50)]],
    )
    assert to_sorted_tuples(warehouse.read(catalog.LOGBOOK), "check_state") == [
        ("WARNING: NOT LANDED YET",)
    ]
    feed(
        follow_logbook,
        "positions",
        [[beacon(at(days=9), receiver_ts=at(-5), speed=50)], []],
    )
    assert warehouse.read(catalog.LOGBOOK).count() == 0


def test_logbook_micro_batch_reads_only_affected_partitions(
    warehouse, feed, tmp_path, monkeypatch
):
    deliver(tmp_path / "in", "openaip_import", [AIRPORT_ROW])
    history = [
        *make_takeoff(at(days=-60)),
        *make_landing(at(days=-60, hours=1)),
        *make_takeoff(at(days=-30)),
    ]
    feed(
        follow_logbook,
        "positions",
        [[*history, *make_takeoff(at(days=-15), src_call="FLR000002")]],
    )
    scanned_partitions = set()
    original_read = StoredTable._rows

    def read_spy(table: StoredTable, *args):
        df = original_read(table, *args)
        scanned_partitions.update(
            re.findall(r"period=([0-9-]+)", " ".join(df.inputFiles()))
        )
        return df

    monkeypatch.setattr(StoredTable, "_rows", read_spy)
    feed(follow_logbook, "positions", [make_landing(at(0))])
    assert scanned_partitions == {
        "2025-04-03",
        "2025-05-05",
    }, "the week of the open flight, and the day of its landing"
    assert_matches_sql(
        warehouse.read(catalog.LOGBOOK), "flight_logbook", warehouse.data_dir
    )
