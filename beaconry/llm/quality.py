"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from beaconry.llm.documents import WORD_PATTERN, bind, text
from beaconry.operators.relational import unique_column_name

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
MIN_WORDS = 10

# Common function words in English, German, French and Spanish.
STOP_WORDS = """
    a and are as at be by for from in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()

# Each signal is a (numerator, denominator) pair of counts. A denominator of None means a raw count.
SIGNALS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive lower and upper bounds for a quality signal.

    ``slack`` is an absolute tolerance on the numerator. It absorbs noise in short texts and is negligible in long ones.
    """

    signal: str
    low: float = -inf
    high: float = inf
    slack: float = 0

    def broken(self, counts: Column) -> Column:
        numerator, denominator = SIGNALS[self.signal]
        divisor = counts[denominator] if denominator else lit(1)
        lower, upper = (
            try_divide(counts[numerator] + offset, divisor)
            for offset in (-self.slack, self.slack)
        )
        return coalesce((upper < self.low) | (lower > self.high), lit(False))


THRESHOLDS = (
    Threshold("words", low=MIN_WORDS),
    Threshold("word_length", low=3, high=10, slack=20),
    Threshold("symbols_per_word", high=0.1),
    Threshold("capital_share", high=0.5),
    Threshold("stop_word_share", low=0.02, slack=0.95),
    Threshold("repeated_word_share", high=0.2),
    Threshold("repeated_line_share", high=0.4),
    Threshold("words_per_line", low=2),
)


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts named in ``SIGNALS``, the list of ``failed`` signals, and a ``kept`` flag.

    Words are delimited by ASCII whitespace. ``n_lines`` counts lines with at least one word, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by a 5-gram that occurs more than once in the text, compared by 64-bit hash.

    Each row is evaluated independently, regardless of its ID or length. All counts are zero for null or
    empty text, and a ratio with a zero denominator never fails a rule.
    """
    result_col = unique_column_name("verdict", docs)
    evaluated = docs.withColumn(
        result_col, _quality_result_expr(thresholds, stop_words)
    )
    return evaluated.withColumns(
        {
            field: col(result_col)[field]
            for field in evaluated.schema[result_col].dataType.names
        }
    ).drop(result_col)


def drop_low_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, without adding columns."""
    return docs.filter(_quality_result_expr(thresholds, stop_words)["kept"])


def _quality_result_expr(
    thresholds: Sequence[Threshold], stop_words: Sequence[str]
) -> Column:
    count_names = dict.fromkeys(
        name for pair in SIGNALS.values() for name in pair if name
    )

    def apply_thresholds(counts: Column) -> Column:
        violations = [
            when(threshold.broken(counts), threshold.signal) for threshold in thresholds
        ]
        failed = array_compact(array(*violations).cast("array<string>"))
        columns = [counts[name].cast("bigint").alias(name) for name in count_names]
        return struct(
            *columns, failed.alias("failed"), (size(failed) == 0).alias("kept")
        )

    all_words = regexp_extract_all(text(), lit(WORD_PATTERN), 0)
    nonblank_lines = F.filter(
        split(text(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind(
        bind(
            all_words,
            lambda words: bind(
                nonblank_lines, lambda lines: _counts(words, lines, stop_words)
            ),
        ),
        apply_thresholds,
    )


def _counts(words: Column, lines: Column, stop_words: Sequence[str]) -> Column:
    ngram_hashes = bind(transform(words, lambda word: xxhash64(word)), _window_hashes)
    stop_word_variants = sorted(
        {
            to_case(word)
            for word in stop_words
            for to_case in (str.lower, str.capitalize, str.upper)
        }
    )
    return struct(
        size(words).alias("n_words"),
        length(concat_ws("", words)).alias("word_chars"),
        regexp_count(text(), lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_count(text(), lit(r"\p{Lu}")).alias("n_capitals"),
        size(F.filter(words, lambda word: word.isin(stop_word_variants))).alias(
            "n_stop_words"
        ),
        bind(ngram_hashes, _count_words_in_repeats).alias("n_repeat_words"),
        size(lines).alias("n_lines"),
        (size(lines) - size(array_distinct(lines))).alias("n_dup_lines"),
    )


def _window_hashes(hashes: Column) -> Column:
    start_hashes = F.slice(
        hashes, 1, greatest(size(hashes) - REPEAT_WINDOW + 1, lit(0))
    )
    return transform(
        start_hashes,
        lambda first, i: xxhash64(
            first, *(hashes[i + n] for n in range(1, REPEAT_WINDOW))
        ),
    )


def _count_words_in_repeats(ngram_hashes: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, avoiding quadratic cost."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["phrase"].isin(
                get(sorted_ngrams, i - 1)["phrase"], get(sorted_ngrams, i + 1)["phrase"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed = transform(
        ngram_hashes,
        lambda ngram, start: struct(ngram.alias("phrase"), start.alias("start")),
    )
    all_distinct = size(array_distinct(ngram_hashes)) == size(ngram_hashes)
    return when(all_distinct, 0).otherwise(
        bind(bind(sort_array(indexed), find_duplicate_starts), count_covered_words)
    )
