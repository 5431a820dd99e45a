"""Tests that late rows reprocess only the affected sender or station and yield the same events as a single run."""

from __future__ import annotations

import random

import pytest

from beaconry.plans import catalog
from tests.support import (
    at,
    deliver,
    heartbeat,
    station_beacon,
    to_sorted_tuples,
)

STATUS = catalog.STATION_STATUS_CHANGES


def test_retry_with_late_rows_replaces_events_from_failed_run(
    run_at, data_dir, fail_once
):
    deliver(data_dir, "statuses", [heartbeat(at(0))])
    STATUS.refresh(run_at())
    deliver(data_dir, "statuses", [heartbeat(at(20), version="2.0")])
    fail_once(f"{STATUS.name}_memory")
    with pytest.raises(OSError):
        STATUS.refresh(run_at())
    deliver(data_dir, "statuses", [heartbeat(at(10), version="2.0")])
    STATUS.refresh(run_at())
    assert to_sorted_tuples(run_at().read(STATUS), "ts", "event") == [
        (at(0), 0),
        (at(10), 4),
    ]


def test_checkpoints_are_pruned_by_age(run_at, data_dir, monkeypatch):
    monkeypatch.setattr("beaconry.plans.change_log.RUNS_BETWEEN_THINNING", 4)
    change_log = catalog.STATION_MOVES
    for hour in (0, 1, 998, 1000):
        deliver(data_dir, "positions", [station_beacon(at(hours=hour))])
        change_log.refresh(run_at())
    assert to_sorted_tuples(change_log.memory(run_at()).read(), "ts") == [
        (at(hours=hour),) for hour in (1, 998, 1000)
    ]
