"""Parse the web server's access log and label each request with its dashboard selections."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beaconry.functions.text import found, parse_timestamp
from beaconry.functions.time import utc_date
from beaconry.operators.relational import aggregate
from beaconry.sources.json_lines import with_parsed_record

# Regexes that extract the dashboard selections from a request's Referer header.
LABEL_PATTERNS = {
    "country": "var-sel_country=([A-Za-z0-9]+)",
    "airport": r"var-sel_airport=([A-Za-z0-9\-%]+)",
    "sender": "var-sel_sender=([A-Z0-9]+)",
    "receiver": "var-sel_receiver=([A-Za-z0-9]+)",
}

_LOG_TIME = "[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"


def labelled(lines: DataFrame) -> DataFrame:
    """Extract the timestamp and labels from each log line. Missing or unparseable values are null."""
    return with_parsed_record(
        lines, "time_local string, http_referer string"
    ).selectExpr(
        "line_no",
        f"{parse_timestamp('record.time_local', _LOG_TIME, 'dd/MMM/yyyy:HH:mm:ss Z')} AS ts",
        *(
            f"{found('record.http_referer', pattern)} AS {label}"
            for label, pattern in LABEL_PATTERNS.items()
        ),
        "raw",
    )


def count_daily_views(lines: DataFrame) -> DataFrame:
    """Count the daily views of each country, airport, sender and receiver."""
    stack_args = ", ".join(f"'{label}', {label}" for label in LABEL_PATTERNS)
    views_df = labelled(lines).selectExpr(
        f"{utc_date('ts')} AS day",
        f"stack({len(LABEL_PATTERNS)}, {stack_args}) AS (label, value)",
        "1L AS requests",
    )
    return merge_daily_views(views_df.filter("day IS NOT NULL AND value IS NOT NULL"))


def merge_daily_views(counts_df: DataFrame) -> DataFrame:
    """Sum partial view counts from different parts of the log. ``ts`` is the start of ``day``."""
    group_keys = ["day", "label", "value"]
    return aggregate(
        counts_df,
        group_keys,
        "sum(requests) AS requests",
        "timestamp_seconds(unix_date(day) * 86400L) AS ts",
    )
