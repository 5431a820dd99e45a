"""Strict parsing of JSON objects from text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beaconry.functions.text import quote
from beaconry.operators.relational import evaluate_once

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"


def with_parsed_record(lines_df: DataFrame, fields_ddl: str) -> DataFrame:
    """Parse ``raw`` into a ``record`` struct column, which is null unless ``raw`` is exactly one valid JSON object.

    Declare fields as strings, which accept any value, so that one type mismatch does not invalidate the record.
    """
    schema = f"record struct<{fields_ddl}>, complete boolean, broken string"
    # Spark ignores anything after the first JSON value. To reject trailing text, parse the input both as an
    # object field and as a single-element array: no trailing text is valid in both.
    wrapped_json = """concat('{"record":', raw, ',"complete":true}')"""
    parsed_df = lines_df.selectExpr(
        "*",
        evaluate_once(
            envelope=f"from_json({wrapped_json}, {quote(schema)}, {_STRICT_JSON_OPTIONS})"
        ),
    )
    is_valid = "envelope.complete AND envelope.broken IS NULL AND json_array_length(concat('[', raw, ']')) = 1"
    return parsed_df.selectExpr(
        *lines_df.columns, f"IF({is_valid}, envelope.record, NULL) AS record"
    )
