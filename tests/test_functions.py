"""Tests for scalar SQL expressions and time spans."""

from __future__ import annotations

from datetime import date

import pytest

from beaconry.functions import geo, labels, text, time
from beaconry.functions.geo import Point
from beaconry.functions.time import (
    UNBOUNDED_SPAN,
    DAY,
    FIVE_MINUTES,
    HOUR,
    Span,
    timestamp_literal,
    merge_spans,
    utc,
)
from beaconry.plans.sql_access import register_functions

ORIGIN = Point("0D", "0D")
BEFORE_1970 = timestamp_literal(utc("1969-12-31T23:58:30.5"))

CASES = {
    f"unix_seconds({time.bucket(BEFORE_1970, FIVE_MINUTES)})": -300,
    time.utc_date(BEFORE_1970): date(1969, 12, 31),
    time.format_hh_mm(time.epoch_minutes(BEFORE_1970)): "23:58",
    time.format_hh_mm("1440 + 65"): "01:05",
    text.address_from_hex("'00fF'"): 255,
    text.address_from_hex(text.quote("ff\n")): None,
    text.address_from_hex("'1234567'"): None,
    text.hex_address("43981L"): "00ABCD",
    text.cast_if_matches("'1e3'", text.SIGNED_DECIMAL, "double"): None,
    text.first_non_empty("NULL", "''", "' '", "'x'"): " ",
    text.quote("it's a \\"): "it's a \\",
    labels.flag("'DE'"): "🇩🇪",
    labels.flag("'de'"): "",
    labels.flag("'-99'"): "",
    labels.flag("string(NULL)"): "",
    labels.address_type_name("0"): "?",
    labels.aircraft_type_name("14"): "GROUND SUPPORT",
    labels.aircraft_type_name("int(NULL)"): "???",
    labels.classify_by_thresholds(
        "70", {"OK": "< 70", "WARNING": "< 80"}, "ERROR"
    ): "WARNING",
    geo.compass_point("11.24D"): "N",
    geo.compass_point("11.25D"): "NNE",
    geo.compass_point("348.75D"): "N",
    geo.compass_point("double(NULL)"): "N",
    geo.sector("14.5D", "180"): 180,
    geo.sector("15.5D", "180"): 210,
    geo.sector("164.6D", "180"): 0,
    geo.sector("double('nan')", "180"): None,
    geo.plane_azimuth(ORIGIN, Point("-1D", "0D")): 270,
    geo.plane_azimuth(ORIGIN, ORIGIN): None,
    geo.sphere_bearing(ORIGIN, Point("1D", "0D")): pytest.approx(90),
    geo.sphere_distance(ORIGIN, Point("0D", "1D")): pytest.approx(111195.08, abs=0.01),
    geo.sphere_distance(Point("10D", "20D"), Point("-170D", "-20D")): pytest.approx(
        20015114.3, abs=1
    ),
    geo.sphere_distance(ORIGIN, Point("double(NULL)", "1D")): None,
    geo.feet_to_metres("1250"): 381.0,
}


def test_expressions(spark):
    values = (
        spark.range(1)
        .selectExpr(*(f"{expression} AS v{i}" for i, expression in enumerate(CASES)))
        .first()
    )
    assert dict(zip(CASES, values)) == CASES


def test_functions_can_be_called_from_sql(spark):
    register_functions(spark)
    row = spark.sql(
        """SELECT unix_seconds(bucket_start(timestamp_seconds(1000), INTERVAL 15 MINUTES)), flag('FR'),
                  hex_address(address_from_hex('abc')), compass_point(plane_azimuth(0, 0, 1, -1))"""
    ).first()
    assert tuple(row) == (900, "🇫🇷", "000ABC", "SE")


def test_span_alignment_preserves_unbounded_ends():
    span = Span("2025-01-01T10:30", "2025-01-03T00:00")
    assert span.covering(DAY) == Span("2025-01-01", "2025-01-03")
    assert span.inside(DAY) == Span("2025-01-02", "2025-01-03")
    assert UNBOUNDED_SPAN.inside(DAY).widened(HOUR).covering(DAY) == UNBOUNDED_SPAN
    assert Span("2025-01-01T12:00+02:00").start == utc("2025-01-01T10:00")


def test_spans_merge_subtract_and_split():
    first = Span("2025-01-01", "2025-01-02")
    second = Span("2025-01-02", "2025-01-03")
    open_ended = Span("2025-01-05")
    assert merge_spans([open_ended, second, first]) == [
        Span("2025-01-01", "2025-01-03"),
        open_ended,
    ]
    assert UNBOUNDED_SPAN.without([first, second, open_ended]) == [
        Span(end="2025-01-01"),
        Span("2025-01-03", "2025-01-05"),
    ]
    assert list(first.steps(20 * HOUR)) == [
        Span("2025-01-01", "2025-01-01T20"),
        Span("2025-01-01T20", "2025-01-02"),
    ]
    with pytest.raises(ValueError):
        list(open_ended.steps(DAY))
