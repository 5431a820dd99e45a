"""Tests that change logs built from out-of-order streams contain the same events as a single batch run."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from beaconry.plans import catalog
from beaconry.sources.inputs import read_input_stream
from beaconry.streaming.changes import follow_changes, follow_changes_in_any_order
from tests.support import (
    assert_matches_sql,
    at,
    beacon,
    deliver,
    heartbeat,
    station_beacon,
    to_sorted_tuples,
)

STATUS = catalog.STATION_STATUS_CHANGES


@pytest.fixture
def take(spark, run_at, data_dir):
    """Provide a function that appends input rows, streams them to completion and returns (ts, event) pairs."""

    def run_stream(rows, change_log=STATUS, start_query=follow_changes_in_any_order):
        input_name = change_log.inputs[0].name
        if rows is not None:
            deliver(data_dir, input_name, rows)
        start_query(
            run_at(), read_input_stream(spark, str(data_dir), input_name), change_log
        ).awaitTermination()
        return to_sorted_tuples(run_at().read(change_log), "ts", "event")

    return run_stream


def test_late_beacon_retracts_reconfiguration(take, run_at):
    change_log = catalog.SENDER_RECONFIGURATIONS
    assert take([station_beacon(at(0))], change_log) == []
    beacons = [
        beacon(at(10 * step), aircraft_type=type_code)
        for step, type_code in enumerate([1, 1, 8, 8])
    ]
    assert take(beacons, change_log) == [(at(0), 0), (at(20), 2)]
    assert take([beacon(at(25), aircraft_type=1)], change_log) == [(at(0), 0)]
    assert (
        change_log.history(run_at()).read().count() == 5
    ), "the station's beacon is not kept"


def test_detects_all_changes_between_long_runs_of_unchanged_beacons(
    take, run_at, data_dir
):
    change_log = catalog.SENDER_RECONFIGURATIONS
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        settings = {
            "aircraft_type": rng.choice([1, 8, None]),
            "address_type": rng.choice([1, 2, 2, 2, None]),
        }
        for _ in range(rng.choice([1, 2, 3, 4, 5, 6, 20])):
            version = rng.choice([None] * 8 + [7.0] * 3 + [7.2])
            step = len(rows) - (rng.random() < 0.1)
            rows.append(
                beacon(at(minutes=3 * step), software_version=version, **settings)
            )
    for batch_index in range(2):
        take(rows[batch_index::2], change_log)
        assert_matches_sql(run_at().read(change_log), change_log.name, data_dir)


def test_rejects_change_log_without_stored_history(take):
    take([heartbeat(at(10))], start_query=follow_changes)
    with pytest.raises(StreamingQueryException, match="without keeping them"):
        take([heartbeat(at(0))])
