"""An inverted trigram index, and Boolean queries that find the candidate documents for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index", 2012. Only printable ASCII trigrams are
indexed. They are lowercased, so one index serves both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    exists,
    explode,
    expr,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    shiftright,
    when,
)

from beaconry.llm.documents import text

MAX_SPELLINGS = 64
PRINTABLE = re.compile("[ -~]{3}")
# Regex syntax that differs between Java (used by Spark) and Python: set operations, \v, octal escapes and most flags.
JAVA_ONLY_SYNTAX = re.compile(
    r"&&|\[\^?\]?(?:\\.|[^\]\\])*\[|\\[v0]|\(\?[a-zA-Z-]*[adLuUx]"
)


@dataclass(frozen=True)
class Query:
    """A Boolean query over ``terms``: AND if ``all_of`` is true, otherwise OR. A term is a trigram or a nested query."""

    all_of: bool
    terms: tuple[Query | str, ...]

    def trigrams(self) -> set[str]:
        return {
            trigram
            for term in self.terms
            for trigram in ([term] if isinstance(term, str) else term.trigrams())
        }

    def evaluate(self, bitmaps: Mapping[str, Column]) -> Column:
        operands = [
            bitmaps[term] if isinstance(term, str) else term.evaluate(bitmaps)
            for term in self.terms
        ]
        return reduce(
            lambda left, right: (
                left.bitwiseAND(right) if self.all_of else left.bitwiseOR(right)
            ),
            operands,
        )


def build_trigram_query(pattern: str) -> Query | None:
    """Return a query that every text matching ``pattern`` satisfies, or None if no required trigrams can be derived."""
    if JAVA_ONLY_SYNTAX.search(pattern):
        return None
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return None


def document_bit() -> tuple[Column, Column]:
    """Return a document's 64-id block and its bit mask within that block. A null id is treated as id 0."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(0))
    return shiftright(doc_id, 6), call_function(
        "shiftleft", expr("1L"), pmod(doc_id, 64).cast("int")
    )


def build_index(docs: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Build posting lists as rows of ``trigram``, ``block`` and ``bitmap``, for all trigrams or those in ``only``.

    Splitting posting lists by block keeps a frequent trigram from skewing a single task.
    """
    char_classes = (
        ["[ -~]"] * 3
        if only is None
        else [_character_class(chars) for chars in zip(*only)]
    )
    trigrams = regexp_extract_all(text(), lit(f"(?i)(?=({''.join(char_classes)}))"), 1)
    block, bit = document_bit()
    postings = docs.select(
        block.alias("block"),
        bit.alias("bit"),
        explode(array_distinct(trigrams)).alias("trigram"),
    )
    postings = postings.withColumn("trigram", lower("trigram"))
    if only is not None:
        postings = postings.filter(col("trigram").isin(*only))
    return postings.groupBy("trigram", "block").agg(bit_or("bit").alias("bitmap"))


def search_index(index: DataFrame, queries: Iterable[Query]) -> DataFrame:
    """Return each ``block`` that has a candidate, with ``bitmaps`` holding one candidate bitmap per query, in order."""
    queries = list(queries)
    trigrams = sorted({trigram for query in queries for trigram in query.trigrams()})
    postings = {
        trigram: bit_or(when(col("trigram") == trigram, col("bitmap")).otherwise(0))
        for trigram in trigrams
    }
    blocks = index.filter(col("trigram").isin(trigrams)).groupBy("block")
    candidates = blocks.agg(
        array(*(query.evaluate(postings) for query in queries)).alias("bitmaps")
    )
    return candidates.filter(exists("bitmaps", lambda bitmap: bitmap != 0))


def _character_class(chars: Iterable[str]) -> str:
    return "[" + "".join(rf"\x{ord(char):02x}" for char in sorted(set(chars))) + "]"


# Result of analyzing a subpattern: the exact strings it can match, a query its matches satisfy, or None if unknown.
MatchInfo = set[str] | Query | None


def _analyze_sequence(items: Iterable[tuple]) -> MatchInfo:
    exact_strings, conjuncts = {""}, []
    for item in items:
        match_info = _analyze_item(*item)
        if (
            isinstance(match_info, set)
            and len(exact_strings) * len(match_info) <= MAX_SPELLINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
        elif isinstance(match_info, set):
            conjuncts, exact_strings = [*conjuncts, exact_strings], match_info
        else:
            conjuncts, exact_strings = [*conjuncts, exact_strings, match_info], {""}
    if not conjuncts:
        return exact_strings
    terms = tuple(filter(None, map(_as_query, [*conjuncts, exact_strings])))
    return Query(True, terms) if terms else None


def _analyze_item(opcode, argument) -> MatchInfo:
    if opcode is syntax.LITERAL and argument < 128:
        return {chr(argument).lower()}
    if opcode is syntax.IN:
        return _analyze_alternation([_analyze_item(*member) for member in argument])
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode is syntax.BRANCH:
        return _analyze_alternation(
            [_analyze_sequence(branch) for branch in argument[1]]
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = argument
        if min_repeats:
            return _as_query(_analyze_sequence(body))
        return (
            _analyze_alternation([{""}, _analyze_sequence(body)])
            if max_repeats == 1
            else None
        )
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    return None


def _analyze_alternation(branches: list[MatchInfo]) -> MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    terms = tuple(map(_as_query, branches))
    return Query(False, terms) if all(terms) else None


def _as_query(match_info: MatchInfo) -> Query | None:
    if not isinstance(match_info, set):
        return match_info
    required_trigrams = {
        tuple(
            filter(
                PRINTABLE.fullmatch, (literal[i : i + 3] for i in range(len(literal)))
            )
        )
        for literal in match_info
    }
    return (
        Query(
            False,
            tuple(Query(True, trigrams) for trigrams in sorted(required_trigrams)),
        )
        if all(required_trigrams)
        else None
    )
