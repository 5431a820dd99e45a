"""Tests that the service ingests each batch exactly once, regardless of batch boundaries and retries."""

from __future__ import annotations

import pytest

from beaconry.plans import catalog, schedule
from tests.support import (
    AIRPORT_ROW,
    TILE,
    at,
    beacon,
    create_input_df,
    heartbeat,
    to_sorted_tuples,
    write_inputs,
)


def test_ingestion_is_idempotent_after_partial_failure_and_replay(
    spark, run_at, data_dir, fail_once
):
    def make_batch(second: int, distance: float, message_count: int) -> tuple:
        positions_df = create_input_df(
            spark, "positions", [beacon(at(second), distance=distance)] * 2
        )
        return positions_df, create_input_df(
            spark, "statuses", [heartbeat(at(second), senders_messages=message_count)]
        )

    def read_stored_rows(table, *columns: str) -> list[tuple]:
        return to_sorted_tuples(run_at().stored(table).read(), *columns)

    # The batch boundary falls inside a time bucket, and the station reboots between the two batches.
    write_inputs(data_dir, openaip_import=[AIRPORT_ROW], elevations=[TILE])
    schedule.take_in(run_at(at(100)), 0, *make_batch(0, 5000.0, 9))
    second_batch = make_batch(200, 7000.0, 2)
    fail_once("statuses")
    with pytest.raises(OSError):
        schedule.take_in(run_at(at(days=1)), 1, *second_batch)
    schedule.take_in(run_at(at(days=1)), 1, *second_batch)
    assert schedule.take_in(run_at(at(days=1)), 1, *second_batch) == {}

    assert (
        read_stored_rows(catalog.POSITIONS_WITH_ELEVATION, "elevation") == [(432,)] * 4
    )
    assert read_stored_rows(catalog.POSITIONS_5M, "ts", "messages") == [(at(0), 4)]
    assert read_stored_rows(catalog.STATION_STATUS_CHANGES, "ts", "event") == [
        (at(0), 0),
        (at(200), 1),
    ]
