"""Rows are processed regardless of event time or delivery method, and only the affected hours are recomputed."""

from __future__ import annotations

import os

import pytest

from beaconry.functions.time import Span
from beaconry.plans import catalog, schedule
from beaconry.plans.inputs import ByEventTime, FeedOffset
from tests.support import (
    AIRPORT_ROW,
    assert_matches_sql,
    at,
    beacon,
    deliver,
    create_input_df,
    append_to_feed,
    make_landing,
    make_takeoff,
    to_sorted_tuples,
    write_inputs,
)


def with_arrival_time(rows: list[dict], ts) -> list[dict]:
    return [row | {"ts": ts} for row in rows]


@pytest.mark.parametrize("is_stored", [True, False], ids=["stored feed", "data folder"])
def test_flight_completes_despite_two_day_clock_skew(run_at, data_dir, is_stored):
    write_inputs(data_dir, openaip_import=[AIRPORT_ROW])
    for minute, rows in [
        (5, make_takeoff(at(0))),
        (10, with_arrival_time(make_landing(at(days=2)), at(minutes=7))),
    ]:
        (
            append_to_feed(run_at(), "positions", rows)
            if is_stored
            else deliver(data_dir, "positions", rows)
        )
        schedule.refresh_groups(run_at(at(minutes=minute)), "logbook")
    assert to_sorted_tuples(
        run_at().read(catalog.LOGBOOK), "landing_ts", "check_state"
    ) == [(at(20, days=2), "OK")]


def test_ingests_new_file_with_old_modification_time(run_at, data_dir):
    write_inputs(data_dir, positions=[beacon(at(0))])
    run_at(at(days=1)).catch_up(catalog.POSITIONS_5M)
    deliver(data_dir, "positions", [beacon(at(days=-9))])
    os.utime(max((data_dir / "positions.parquet").iterdir()), (1000, 1000))
    run_at(at(days=1)).catch_up(catalog.POSITIONS_5M)
    assert to_sorted_tuples(run_at().stored(catalog.POSITIONS_5M).read(), "ts") == [
        (at(days=-9),),
        (at(0),),
    ]
    assert run_at(at(days=1)).catch_up(catalog.POSITIONS_5M) == {}


def test_late_beacon_reads_only_partitions_covering_its_event_time(
    run_at, data_dir, watch_reads
):
    *on_time_beacons, late_beacon = make_takeoff(at(days=-38))
    write_inputs(data_dir)
    append_to_feed(
        run_at(),
        "positions",
        [*on_time_beacons, *(beacon(at(days=-day, hours=3)) for day in range(1, 41))],
    )
    run_at(at(0)).catch_up(catalog.TAKEOFF_EVENTS)
    assert to_sorted_tuples(run_at().read(catalog.TAKEOFF_EVENTS), "event") == [(4,)]

    append_to_feed(run_at(), "positions", with_arrival_time([late_beacon], at(60)))
    scanned_partitions = watch_reads()
    assert run_at(at(300)).catch_up(catalog.TAKEOFF_EVENTS) == {"events_takeoff": 1}
    assert scanned_partitions["positions"] == {"2025-03-28", "2025-05-05"}
    assert to_sorted_tuples(run_at().read(catalog.TAKEOFF_EVENTS), "event") == [(6,)]


def test_late_beacon_retracts_takeoff(run_at, data_dir):
    write_inputs(data_dir, openaip_import=[AIRPORT_ROW])
    append_to_feed(
        run_at(),
        "positions",
        [
            *make_takeoff(at(0)),
            *make_landing(at(hours=1)),
            *make_takeoff(at(0), src_call="FLR000002"),
        ],
    )
    schedule.refresh_groups(run_at(at(hours=2)), "logbook")
    append_to_feed(
        run_at(),
        "positions",
        with_arrival_time([beacon(at(15), speed=None)], at(days=20)),
    )
    schedule.refresh_groups(run_at(at(300, days=20)), "logbook")
    assert to_sorted_tuples(run_at().read(catalog.MOVEMENTS), "src_call", "event") == [
        ("FLR000001", 7),
        ("FLR000002", 6),
    ]
    assert_matches_sql(run_at().read(catalog.LOGBOOK), "flight_logbook", data_dir)


def test_event_time_index_covers_rows_written_without_indexing(spark, run_at):
    unindexed_rows = with_arrival_time([beacon(at(0))], at(days=-3))
    run_at().stored(catalog.POSITIONS).replace(
        create_input_df(spark, "positions", unindexed_rows)
    )
    append_to_feed(
        run_at(),
        "positions",
        [
            *with_arrival_time([beacon(at(1))], at(days=4)),
            beacon(at(days=1), receiver_ts=None),
        ],
    )
    by_event_time = ByEventTime(catalog.POSITIONS)
    assert to_sorted_tuples(by_event_time.read(run_at(), Span(at(0), at(2))), "ts") == [
        (at(days=-3),),
        (at(days=4),),
    ]
    assert by_event_time.read(run_at(), Span(at(2), at(60))).inputFiles() == []


def test_expired_deliveries_are_replayed_from_feed(run_at, monkeypatch):
    monkeypatch.setattr("beaconry.plans.inputs.REMEMBERED_DELIVERIES", 2)
    for day, name in enumerate("abc"):
        append_to_feed(run_at(), "positions", [beacon(at(days=3 * day), src_call=name)])
    assert to_sorted_tuples(
        catalog.POSITIONS.arrivals(run_at(), FeedOffset(2)), "src_call"
    ) == [("c",)]
    assert to_sorted_tuples(
        catalog.POSITIONS.arrivals(run_at(), FeedOffset(1)), "src_call"
    ) == [("a",), ("b",), ("c",)]
    assert len(catalog.POSITIONS.obsolete_paths(run_at())) == 2
