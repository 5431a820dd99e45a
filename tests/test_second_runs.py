"""Tests that rerunning a job on an existing store after new rows arrive matches a run on an empty store."""

from __future__ import annotations

from datetime import date

import pytest

from beaconry.functions.time import Span
from beaconry.plans import catalog, jobs, schedule
from beaconry.plans.concurrency import run_jobs
from beaconry.plans.warehouse import Warehouse
from beaconry.sources.schemas import SCHEMAS
from tests.awkward import mixed
from tests.support import (
    AIRPORT_ROW,
    at,
    beacon,
    deliver,
    make_landing,
    make_takeoff,
    to_sorted_tuples,
    write_inputs,
)

JOBS = {
    catalog.SENDERS_JOINED: jobs.update_senders,
    catalog.RECEIVERS_JOINED: jobs.update_receivers,
    catalog.LEAGUE_TABLE: jobs.update_ranking,
    catalog.LOGBOOK: jobs.update_logbook,
    catalog.SENDER_RECONFIGURATIONS: lambda warehouse: jobs.advance_change_logs(
        warehouse, interval=None
    ),
    catalog.CONFIRMATIONS: lambda warehouse: jobs.update_confirmations(
        warehouse, date(2025, 3, 1), date(2025, 6, 1)
    ),
    catalog.DUPLICATES: lambda warehouse: warehouse.refresh(catalog.DUPLICATES),
    catalog.DAILY_SCORES: lambda warehouse: warehouse.refresh(catalog.DAILY_SCORES),
    catalog.DEVICE_OVERVIEW: lambda warehouse: warehouse.refresh(
        catalog.DEVICE_OVERVIEW
    ),
    catalog.SENDER_QUALITIES: lambda warehouse: warehouse.catch_up(
        catalog.SENDER_QUALITIES
    ),
}


@pytest.fixture(scope="module")
def after_two_runs(spark, tmp_path_factory) -> dict:
    """Run each job twice on its own store, adding later beacons and the rest of the device database between runs."""
    data_dir = tmp_path_factory.mktemp("inputs")
    stores_dir = tmp_path_factory.mktemp("stores")
    incremental_inputs = {
        name: mixed(name).sort_by("ts") for name in ("positions", "statuses")
    }
    incremental_inputs["ddb_import"] = mixed("ddb_import")
    write_inputs(
        data_dir,
        **{name: mixed(name) for name in SCHEMAS if name not in incremental_inputs},
    )
    for is_first_run in (True, False):
        for name, rows in incremental_inputs.items():
            deliver(
                data_dir,
                name,
                rows[: len(rows) // 4] if is_first_run else rows[len(rows) // 4 :],
            )
        warehouses = {
            table: Warehouse(spark, data_dir, stores_dir / table.name, "2025-05-11")
            for table in JOBS
        }
        run_jobs(
            spark,
            {
                table: lambda table=table: JOBS[table](warehouses[table])
                for table in JOBS
            },
        )
    return warehouses


def test_landing_arriving_three_days_late_completes_flight(run_at, data_dir):
    write_inputs(data_dir, positions=make_takeoff(at(0)), openaip_import=[AIRPORT_ROW])
    schedule.refresh_groups(run_at(at(days=3)), "logbook")
    deliver(
        data_dir,
        "positions",
        [row | {"ts": at(60, days=3)} for row in make_landing(at(hours=1))],
    )
    schedule.refresh_groups(run_at(at(300, days=3)), "logbook")
    assert to_sorted_tuples(
        run_at().read(catalog.LOGBOOK), "landing_ts", "check_state"
    ) == [(at(20, hours=1), "OK")]


def test_detects_takeoff_at_boundary_of_adjacent_ranges(run_at, data_dir):
    write_inputs(data_dir, positions=make_takeoff(at(0)), openaip_import=[AIRPORT_ROW])
    for span in (Span(end=at(15)), Span(at(15))):
        jobs.update_logbook(run_at(), span)
    assert to_sorted_tuples(
        run_at().read(catalog.MOVEMENTS), "receiver_ts", "event"
    ) == [(at(20), 6)]
    assert to_sorted_tuples(run_at().read(catalog.LOGBOOK), "takeoff_ts") == [(at(20),)]


def test_late_beacon_retracts_confirmed_change(run_at, data_dir):
    change_log = catalog.SENDER_RECONFIGURATIONS
    for hours, type_codes, expected in [
        ((0, 1, 2), (1, 1, 8), [0]),
        ((4,), (8,), [0, 2]),
        ((3,), (1,), [0]),
    ]:
        deliver(
            data_dir,
            "positions",
            [
                beacon(at(hours=hour), aircraft_type=code)
                for hour, code in zip(hours, type_codes)
            ],
        )
        change_log.refresh(run_at())
        assert [
            event for (event,) in to_sorted_tuples(run_at().read(change_log), "event")
        ] == expected
