"""Tests that incremental runs, reruns and retries after a failure produce the same tables as a single run."""

from __future__ import annotations

from datetime import date

import pyarrow.compute as pc
import pytest

from beaconry.functions.beacons import COORDINATES
from beaconry.functions.time import DAY, HOUR, Span, utc
from beaconry.plans import catalog, dashboards, jobs
from beaconry.plans.tables import EmptyLoadError
from beaconry.plans.warehouse import Warehouse
from beaconry.sources.schemas import SCHEMAS
from tests.awkward import mixed
from tests.support import (
    TILE,
    assert_matches_sql,
    at,
    beacon,
    deliver,
    heartbeat,
    to_sorted_tuples,
    write_inputs,
)


def write_inputs_except(data_dir, *excluded):
    write_inputs(
        data_dir, **{name: mixed(name) for name in SCHEMAS if name not in excluded}
    )


def test_change_is_confirmed_by_later_run(run_at, data_dir):
    changed = {"aircraft_type": 8, "software_version": 7.0}
    write_inputs(
        data_dir,
        positions=[
            beacon(at(0)),
            beacon(at(1)),
            beacon(at(2), **changed),
            beacon(at(days=90), **changed),
        ],
    )
    change_log = catalog.SENDER_RECONFIGURATIONS
    for rows_written, event in [(2, 32), (1, 34), (0, 34)]:
        assert change_log.advance(run_at()) == rows_written
        assert to_sorted_tuples(run_at().read(change_log), "ts", "event") == [
            (at(0), 0),
            (at(2), event),
        ]


def test_scheduled_refresh_covers_whole_buckets():
    now = utc("2025-05-11T10:07")
    assert catalog.POSITIONS_5M.regular_span(now) == Span(
        "2025-05-11T09:10", "2025-05-11T10:00"
    )
    assert catalog.RADIAL_15M.regular_span(now) == Span(
        "2025-05-11T08:15", "2025-05-11T09:45"
    )
    assert catalog.RECEIVER_SETUP_1H.regular_span(now) == Span(
        "2025-05-11T03:00", "2025-05-11T09:00"
    )
    assert catalog.STATUSES_1D.regular_span(now) == Span("2025-05-04", "2025-05-10")


def test_scheduled_refresh_materializes_only_buckets_in_refresh_window(
    run_at, data_dir
):
    write_inputs(
        data_dir, positions=[beacon(at(minutes=-minutes)) for minutes in (61, 60, 6, 5)]
    )
    jobs.refresh_rollups(run_at(at(0)), [catalog.POSITIONS_5M])
    buckets = to_sorted_tuples(
        catalog.POSITIONS_5M.current(run_at(at(0))), "ts", "is_stored"
    )
    assert [is_stored for _, is_stored in buckets] == [False, True, True, False]


def test_rollups_include_recent_rows_but_late_rows_require_backfill(run_at, data_dir):
    rollups = [catalog.POSITIONS_SENDER_1D, catalog.POSITIONS_5M]
    daily_beacons = [beacon(at(days=day)) for day in range(4)]
    write_inputs(data_dir, positions=daily_beacons)
    run_at(at(days=3, hours=1)).refresh(*rollups)
    deliver(data_dir, "positions", daily_beacons)

    def get_daily_message_counts():
        return [
            row[1:]
            for row in to_sorted_tuples(
                catalog.POSITIONS_SENDER_1D.current(run_at()),
                "ts",
                "messages",
                "is_stored",
            )
        ]

    deliver(data_dir, "positions", [beacon(at(days=3, hours=2))] * 10)
    assert get_daily_message_counts() == [(1, True), (1, True), (1, True), (11, False)]
    jobs.backfill(
        run_at(at(days=3, hours=1)),
        rollups,
        Span(at(hours=12), at(days=2, hours=12)),
        step=31 * HOUR,
    )
    assert get_daily_message_counts() == [(1, True), (2, True), (2, True), (11, False)]


def test_incremental_confirmations_include_arrivals_across_midnight(run_at, data_dir):
    write_inputs(data_dir, positions=mixed("positions"))
    for date_range in (
        [date(2025, 3, 1), date(2025, 5, 4)],
        [date(2025, 5, 5)],
        [date(2025, 5, 6), date(2025, 6, 1)],
    ):
        assert jobs.update_confirmations(run_at(), *date_range)["confirmations_1d"] > 0
    assert_matches_sql(
        run_at().read(catalog.CONFIRMATIONS), "confirmations_1d", data_dir
    )


def test_failed_registry_load_preserves_existing_tables(
    spark, run_at, data_dir, tmp_path, fail_once
):
    def make_device(line_no):
        return {
            "line_no": line_no,
            "device_id": str(line_no),
            "tracked": "Y",
            "identified": "Y",
        }

    write_inputs(data_dir, ddb_import=[make_device(1), make_device(2)])
    jobs.reload_registries(run_at())
    warehouse = Warehouse(
        spark,
        write_inputs(tmp_path / "next", ddb_import=[make_device(2)]),
        run_at().store,
    )
    fail_once("ddb")
    with pytest.raises(OSError):
        jobs.reload_registries(warehouse)
    assert to_sorted_tuples(warehouse.read(catalog.COMBINED_REGISTRY), "address") == [
        (1,),
        (2,),
    ]
    jobs.reload_registries(warehouse)
    assert to_sorted_tuples(warehouse.read(catalog.COMBINED_REGISTRY), "address") == [
        (2,)
    ]

    error_page_dir = write_inputs(
        tmp_path / "broken", ddb_import=[{"line_no": 1, "device_type": "<html>"}]
    )
    with pytest.raises(EmptyLoadError):
        jobs.reload_registries(Warehouse(spark, error_page_dir, warehouse.store))
    assert to_sorted_tuples(warehouse.read(catalog.DDB), "address") == [(2,)]


def test_terrain_is_loaded_only_once(run_at, data_dir):
    write_inputs(data_dir)
    assert "elevations" in jobs.load_static_data(run_at())
    assert "elevations" not in jobs.load_static_data(run_at())


def test_elevations_are_filled_only_within_time_range(run_at, data_dir):
    rows = [beacon(at(hours=hour)) for hour in (0, 1, 30, 31)] + [
        beacon(at(hours=2), elevation=7)
    ]
    write_inputs(data_dir, positions=rows, elevations=[TILE])
    positions = run_at().stored(catalog.POSITIONS)
    positions.replace(run_at().read(catalog.POSITIONS))
    original_rows = to_sorted_tuples(positions.read().drop("elevation"))

    jobs.fill_elevations(run_at(), Span(at(hours=1), at(hours=31)), step=DAY)
    assert [
        row[1] for row in to_sorted_tuples(positions.read(), "ts", "elevation")
    ] == [None, 432, 7, 432, None]
    jobs.fill_elevations(run_at())
    assert to_sorted_tuples(positions.read().drop("elevation")) == original_rows
    filled_df = positions.read().selectExpr(
        "ts", "src_call", "receiver", *COORDINATES, "elevation"
    )
    assert_matches_sql(filled_df, "fill_elevations", data_dir)


def test_dashboard_filters(run_at, data_dir):
    statuses = [
        heartbeat(at(i), src_call=name, cpu_temperature=40.0 + i)
        for i in range(3)
        for name in ("Alpha", "O'Hare")
    ]
    write_inputs(
        data_dir,
        statuses=statuses,
        positions=[beacon(at(i), src_call=name) for i in range(3) for name in "ab"],
    )
    readings_df = dashboards.latest_gauges(run_at(), "O'Hare", Span(end=at(2)))
    assert to_sorted_tuples(readings_df, "src_call", "cpu_temperature") == [
        ("O'Hare", 41.0)
    ]
    assert to_sorted_tuples(
        dashboards.tracks(run_at(), "b", Span(at(1))), "src_call", "seq", "ts"
    ) == [("b", 1, at(1)), ("b", 2, at(2))]
    assert to_sorted_tuples(
        dashboards.signal_readings(run_at(), "Alpha", Span(at(2))), "src_call", "ts"
    ) == [("Alpha", at(2))]
    assert to_sorted_tuples(
        dashboards.quality_series(run_at(), "Alpha"), "receiver", "normalized_quality"
    ) == [("Alpha", 20.0)]
