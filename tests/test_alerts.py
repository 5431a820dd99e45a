"""Tests that timers emit each inactivity alert exactly once, even across stream restarts."""

from __future__ import annotations

import pyarrow as pa
import pytest

from beaconry.analytics.coverage import detect_outages
from beaconry.functions.time import HOUR, to_micros
from beaconry.plans import catalog
from beaconry.sources.inputs import read_input_stream
from beaconry.streaming import alerts
from tests.support import (
    at,
    beacon,
    deliver,
    heartbeat,
    station_beacon,
    to_sorted_tuples,
    write_inputs,
)


@pytest.fixture
def resume(spark, run_at, data_dir):
    """Return a callable that appends input rows, resumes the stream from its checkpoint and returns new alerts."""
    write_inputs(data_dir)
    seen_alerts = []

    def run(until=None, **feeds) -> list[tuple]:
        for name, rows in feeds.items():
            deliver(data_dir, name, rows)
        if until:
            alerts.get_alert_clock(run_at()).advance(until)
        streams = (read_input_stream(spark, data_dir, name) for name in alerts.INPUTS)
        alerts.start_alert_stream(run_at(), *streams).awaitTermination()
        new_alerts = to_sorted_tuples(
            alerts.alerts(run_at()).read(), "station", "ts", "state", "last_sign"
        )
        for alert in seen_alerts:
            new_alerts.remove(alert)
        seen_alerts.extend(new_alerts)
        return new_alerts

    return run


def test_inactivity_alerts_fire_without_new_station_events(resume, run_at):
    assert resume(
        positions=[beacon(at(1)), station_beacon(at(0), "Bravo")],
        statuses=[heartbeat(at(0))],
    ) == [
        ("Alpha", at(0), "ONLINE", None),
        ("Alpha", at(1), "GOOD", None),
        ("Bravo", at(0), "ONLINE", None),
    ]
    # Rows that don't count as station activity still advance event time. A heartbeat exactly at the timeout is too late.
    assert resume(
        positions=[beacon(at(hours=1.5), src_call="RND1")],
        statuses=[heartbeat(at(hours=1))],
    ) == [
        ("Alpha", at(hours=1), "OFFLINE", at(0)),
        ("Alpha", at(hours=1), "ONLINE", at(0)),
        ("Bravo", at(hours=1), "OFFLINE", at(0)),
    ]
    just_before_timeout = at(hours=2, microseconds=-1)
    assert resume(
        statuses=[heartbeat(just_before_timeout)], until=at(1, days=7, milliseconds=-1)
    ) == [
        ("Alpha", just_before_timeout + HOUR, "OFFLINE", just_before_timeout),
        ("Alpha", at(1, days=3), "WARNING", at(1)),
    ]
    assert resume(until=at(1, days=7)) == [("Alpha", at(1, days=7), "BLIND", at(1))]

    offline_df = alerts.alerts(run_at()).read().filter("state = 'OFFLINE'")
    outages_df = detect_outages(
        run_at().read(catalog.POSITIONS), run_at().read(catalog.STATUSES), at(1, days=7)
    )
    assert to_sorted_tuples(offline_df, "station", "last_sign") == to_sorted_tuples(
        outages_df, "src_call", "ts_start"
    )


def test_continuous_activity_is_preaggregated_to_one_row_per_hour():
    timestamps = range(0, to_micros(3 * HOUR), 100_000)
    columns = {
        "station": ["Alpha"] * len(timestamps),
        "light": ["sighted"] * len(timestamps),
        "moment": timestamps,
    }
    events = pa.table(columns | {"hour": [ts // to_micros(HOUR) for ts in timestamps]})
    spans = pa.Table.from_batches(
        alerts._aggregate_activity_spans(iter(events.to_batches(10_000)))
    ).drop_null()
    assert spans["first"].to_pylist() == [hour * to_micros(HOUR) for hour in range(3)]
