"""Validation rules that beacon feed rows must pass before they are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Required string fields for each feed, mapped to their maximum length in characters.
_HEADER_LIMITS = {"src_call": 9, "dst_call": 9, "receiver": 9, "receiver_time": 7}
FIELD_LIMITS = {
    "positions": {**_HEADER_LIMITS, "symbol_table": 1, "symbol_code": 1},
    "statuses": _HEADER_LIMITS,
}

_TIMESTAMP_OPTIONS = (
    """map('timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX')"""
)


def _rejection_reason_sql(feed: str) -> str:
    """Build a SQL expression that returns a row's rejection reason, or null if the row is valid."""
    when_clauses = " ".join(
        f"WHEN {field} IS NULL THEN '{field} is missing'"
        f" WHEN length({field}) > {max_length} THEN '{field} is longer than {max_length}'"
        for field, max_length in FIELD_LIMITS[feed].items()
    )
    return f"CASE WHEN ts IS NULL THEN 'ts is missing' {when_clauses} END"


def filter_valid_rows(df: DataFrame, feed: str) -> DataFrame:
    return df.filter(f"{_rejection_reason_sql(feed)} IS NULL")


def get_rejected_rows(df: DataFrame, feed: str) -> DataFrame:
    """Return invalid rows for the error table. A missing arrival timestamp defaults to the Unix epoch."""
    return df.filter(f"{_rejection_reason_sql(feed)} IS NOT NULL").selectExpr(
        "coalesce(ts, timestamp_seconds(0)) AS ts",
        f"'{feed}' AS feed",
        f"to_json(struct(*), {_TIMESTAMP_OPTIONS}) AS raw_message",
        f"{_rejection_reason_sql(feed)} AS error_message",
    )
