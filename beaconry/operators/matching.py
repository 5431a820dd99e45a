"""Match values against range and regular expression lookup tables using equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beaconry.functions.text import quote
from beaconry.operators.relational import aggregate

_PREFIX_LENGTH = 4
# A pattern's leading letters, digits and hyphens, unless a quantifier makes them optional.
_LITERAL_PREFIX = rf"\A(?:(?:[A-Za-z0-9-]|\\-)(?![?*{{]|\\Q)){{0,{_PREFIX_LENGTH}}}"
# A group with no nested groups and only simple character classes and escapes.
_SIMPLE_GROUP = r"\((?:[^()\[\]\\]|\\[^()Qc]|\[[^()\[\]\\]+\])*+\)"
# Parentheses that may be escaped, quoted, inside a character class or part of an inline flag.
_AMBIGUOUS_NESTING = r"\\[()Qc]|\[[^\]]*[(\[\\]|\[\^?\]|\(\?(?!:)"


def match_first_range(
    df: DataFrame,
    input_col: str,
    ranges: DataFrame,
    output_col: str,
    bucket_bits: int = 14,
) -> DataFrame:
    """Return each distinct number in ``input_col`` with its first matching range as struct ``output_col``.

    Ranges run from ``lower_limit`` to ``upper_limit`` inclusive and are ordered by their first column.
    Unmatched values are dropped.
    """
    bucketed_ranges = ranges.filter("lower_limit <= upper_limit").selectExpr(
        f"struct(*) AS {output_col}",
        f"explode(sequence(shiftright(lower_limit, {bucket_bits}), shiftright(upper_limit, {bucket_bits}))) AS bucket",
    )
    matches = (
        df.selectExpr(input_col, f"shiftright({input_col}, {bucket_bits}) AS bucket")
        .join(bucketed_ranges, "bucket")
        .filter(
            f"{input_col} BETWEEN {output_col}.lower_limit AND {output_col}.upper_limit"
        )
    )
    return aggregate(matches, [input_col], f"min({output_col}) AS {output_col}")


def match_first_pattern(
    df: DataFrame, input_col: str, rules: DataFrame, output_col: str
) -> DataFrame:
    """Return each distinct string in ``input_col`` with the first rule whose ``regex`` fully matches it.

    Rules are ordered by their first column, invalid patterns match nothing, and unmatched values are
    dropped. A string is tested only against rules whose literal prefix it shares. A rule that may contain
    top-level alternation has no such prefix and is tested against every string.
    """
    may_have_alternation = (
        f"contains(regex, '|') AND (rlike(regex, {quote(_AMBIGUOUS_NESTING)})"
        f" OR contains(regexp_replace(regex, {quote(_SIMPLE_GROUP)}, ''), '|'))"
    )
    literal_prefix = (
        rf"replace(regexp_extract(regex, {quote(_LITERAL_PREFIX)}, 0), '\\')"
    )
    # A pattern may end inside a \Q quote, which must be closed with \E before the anchor.
    anchored_variants = [
        f"concat({quote(r'\A(?:')}, regex, {quote(suffix)})"
        for suffix in (r")\z", r"\E)\z")
    ]
    when_clauses = " ".join(
        f"WHEN {_is_valid_regex(pattern)} THEN {pattern}"
        for pattern in anchored_variants
    )
    indexed_rules = rules.filter(_is_valid_regex("regex")).selectExpr(
        f"struct(*) AS {output_col}",
        f"IF({may_have_alternation}, '', {literal_prefix}) AS start",
        f"CASE {when_clauses} END AS whole",
    )
    prefixes = ", ".join(
        f"left({input_col}, {length})" for length in range(_PREFIX_LENGTH + 1)
    )
    matches = (
        df.filter(f"{input_col} IS NOT NULL")
        .select(input_col)
        .distinct()
        .selectExpr(input_col, f"explode(array_distinct(array({prefixes}))) AS start")
        .join(indexed_rules, "start")
        .filter(f"rlike({input_col}, whole)")
    )
    return aggregate(matches, [input_col], f"min({output_col}) AS {output_col}")


def _is_valid_regex(pattern: str) -> str:
    """Return a SQL predicate that validates a pattern up front, since an invalid one makes ``rlike`` fail the job."""
    return (
        f"try_reflect('java.util.regex.Pattern', 'matches', {pattern}, '') IS NOT NULL"
    )
