"""Tests that incremental refreshes of full-history tables process only changed data and match a full rebuild."""

from __future__ import annotations

from pathlib import Path

import pytest

from beaconry.functions.time import DAY, Span
from beaconry.operators.differences import classify_changes
from beaconry.plans import catalog, schedule
from tests.support import (
    AIRPORT_ROW,
    assert_matches_sql,
    assert_same_rows,
    at,
    beacon,
    deliver,
    append_to_feed,
    heartbeat,
    make_landing,
    count_written_rows,
    station_beacon,
    table,
    make_takeoff,
    to_sorted_tuples,
    write_inputs,
)

DAILY_ROLLUPS = (
    catalog.ORIGINAL_ADDRESS_1D,
    catalog.POSITIONS_SENDER_1D,
    catalog.POSITIONS_RECEIVER_1D,
    catalog.STATUSES_RECEIVER_1D,
)
SQUARE = [
    [
        [
            {"lon": lon, "lat": lat}
            for lon, lat in [(9, 47), (11, 47), (11, 49), (9, 49), (9, 47)]
        ]
    ]
]


def test_latest_state_refresh_reads_past_partitions_only_for_late_rows(
    run_at, data_dir, watch_reads, fail_once
):
    def refresh_and_verify(now) -> set[str]:
        """Refresh, check against the reference SQL, and return the dates of the feed and rollup partitions read."""
        reads_by_table = watch_reads()
        run_at(now).catch_up(*DAILY_ROLLUPS, catalog.SENDERS, catalog.RECEIVERS)
        tables = ["positions", "statuses", *(rollup.name for rollup in DAILY_ROLLUPS)]
        partition_dates = {
            partition[:10] for name in tables for partition in reads_by_table[name]
        }
        assert_matches_sql(run_at().read(catalog.SENDERS), "senders_latest", data_dir)
        assert_matches_sql(
            run_at().read(catalog.RECEIVERS), "receivers_latest", data_dir
        )
        return partition_dates

    # The current day is a Thursday, the first day of a weekly partition.
    past_days = [at(days=day) for day in range(-30, 3)]
    type_change_rows = [
        beacon(past_days[1], src_call="FLR000002", aircraft_type=8),
        beacon(past_days[5], src_call="FLR000002"),
    ]
    append_to_feed(
        run_at(),
        "positions",
        [*map(beacon, past_days), *map(station_beacon, past_days), *type_change_rows],
    )
    append_to_feed(run_at(), "statuses", map(heartbeat, past_days))
    refresh_and_verify(at(days=3))

    append_to_feed(
        run_at(),
        "positions",
        [beacon(at(60, days=3), receiver="Bravo", original_address=7)],
    )
    assert refresh_and_verify(at(300, days=3)) == {"2025-05-08"}

    # This late beacon is the last of its day, so its null retracts that day's aircraft type.
    append_to_feed(
        run_at(),
        "positions",
        [beacon(past_days[5] + DAY / 4, src_call="FLR000002", aircraft_type=None)],
    )
    assert refresh_and_verify(at(600, days=3)) == {"2025-04-10", "2025-05-08"}
    assert to_sorted_tuples(
        run_at().read(catalog.SENDERS), "src_call", "aircraft_type"
    ) == [("FLR000001", 1), ("FLR000002", 8)]

    append_to_feed(
        run_at(),
        "statuses",
        [heartbeat(past_days[0]), heartbeat(at(days=4), version="2.0")],
    )
    fail_once("receivers")
    with pytest.raises(OSError):
        refresh_and_verify(at(days=5))
    refresh_and_verify(at(days=5))


def test_league_refresh_rewrites_only_affected_days(spark, run_at):
    league = catalog.LEAGUE_TABLE
    scores = run_at().stored(catalog.DAILY_SCORES)
    schema = """ts timestamp, receiver string, src_call string, ts_first timestamp, ts_last timestamp,
        altitude_max int, distance_max double, online double, is_disqualified boolean"""

    def day_start(offset: int):
        return at(days=offset, hours=-12)

    def create_scores_df(*entries: tuple[int, str, float]):
        rows = (
            (
                day_start(n),
                station,
                "a",
                day_start(n),
                day_start(n),
                1,
                distance,
                1.0,
                False,
            )
            for n, station, distance in entries
        )
        return table(spark, schema, rows)

    def set_station_countries(**countries: str) -> None:
        rows = [(station, iso2, iso2.lower()) for station, iso2 in countries.items()]
        run_at().stored(catalog.NATIONALITIES).replace(
            table(spark, "src_call string, iso2 string, flag string", rows)
        )

    def refresh_and_get_rewritten_days() -> set[int]:
        existing_dirs = set(Path(run_at().store, league.name).glob("data-*"))
        league.refresh(run_at())
        assert_same_rows(run_at().read(league), league.derive(run_at()))
        new_dirs = set(Path(run_at().store, league.name).glob("data-*")) - existing_dirs
        assert len(new_dirs) <= 1
        return {
            (ts - day_start(0)).days
            for path in new_dirs
            for (ts,) in to_sorted_tuples(spark.read.parquet(str(path)), "ts")
        }

    # Only every other day is ranked.
    scores.replace(
        create_scores_df(
            *((n, "Alpha", 1000.0 + n) for n in range(0, 200, 2)), (120, "Bravo", 9e4)
        )
    )
    set_station_countries(Alpha="DE", Bravo="DE")
    assert refresh_and_get_rewritten_days() == set(range(0, 200, 2))
    assert refresh_and_get_rewritten_days() == set()
    scores.replace_periods(
        create_scores_df((70, "Alpha", 5.0)), [Span(day_start(70), day_start(71))]
    )
    assert refresh_and_get_rewritten_days() == set(range(70, 131, 2))
    scores.replace_periods(
        create_scores_df((5, "Alpha", 5.0)),
        [Span(day_start(5), day_start(6)), Span(day_start(190), day_start(191))],
    )
    assert refresh_and_get_rewritten_days() == {
        5,
        *range(6, 65, 2),
        *range(192, 200, 2),
    }
    set_station_countries(Alpha="DE", Bravo="AT")
    assert refresh_and_get_rewritten_days() == set(range(120, 181, 2))


def test_new_airports_backfill_past_flights_without_reading_positions(
    run_at, data_dir, watch_reads, fail_once
):
    def refresh_logbook(day: int) -> None:
        run_at(at(days=day)).catch_up(*schedule.GROUPS["logbook"].tables)

    write_inputs(data_dir, openaip_import=[AIRPORT_ROW])
    append_to_feed(
        run_at(),
        "positions",
        [
            *make_takeoff(at(days=-30)),
            *make_takeoff(at(0)),
            *make_landing(at(hours=1), lon=11.0),
        ],
    )
    refresh_logbook(2)
    assert to_sorted_tuples(run_at().read(catalog.MOVEMENTS), "airport_name") == [
        ("Field",),
        ("Field",),
    ]

    deliver(
        data_dir,
        "openaip_import",
        [AIRPORT_ROW | {"line_no": 2, "name": "Meadow", "lon": "01100.000E"}],
    )
    reads_by_table = watch_reads()
    fail_once("flight_logbook")
    with pytest.raises(OSError):
        refresh_logbook(3)
    refresh_logbook(3)
    assert not reads_by_table["positions"]
    assert (
        count_written_rows(run_at().store, "takeoffs") == 2 + 2
    ), "only the day of the landing is written again"
    assert ("OK",) in to_sorted_tuples(run_at().read(catalog.LOGBOOK), "check_state")
    assert_matches_sql(run_at().read(catalog.LOGBOOK), "flight_logbook", data_dir)


def test_nulls_and_nearly_equal_numbers_count_as_unchanged(spark):
    nan, inf = float("nan"), float("inf")
    pairs = [
        (None, None),
        (nan, nan),
        (1, 1 + 1e-12),
        (0, 0),
        (1, 1.001),
        (None, 0),
        (1, inf),
        (1, nan),
    ]
    before_df, after_df = (
        table(spark, "key int, value double", enumerate(values))
        for values in zip(*pairs)
    )
    assert [
        change_type
        for _, change_type in to_sorted_tuples(
            classify_changes(before_df, after_df, ["key"])
        )
    ] == ["unchanged"] * 4 + ["updated"] * 4
