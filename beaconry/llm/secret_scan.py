"""Find credentials in texts, with built-in functions only.

A rule whose pattern has mandatory trigrams runs only on the documents that the trigram index
names for it. The other rules read every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from beaconry.llm.documents import join_results, document_key, select_keyed_texts, text
from beaconry.llm.trigrams import (
    Query,
    build_index,
    document_bit,
    search_index,
    build_trigram_query,
)
from beaconry.operators.relational import union_all
from beaconry.storage.scratch import stage


@dataclass(frozen=True)
class SecretRule:
    """A ``secret`` that directly follows a ``context``: Java patterns without numbered back references.

    Matches are leftmost and do not overlap. One whose secret is shorter than ``min_length`` still uses
    up its text, but is not reported. The secret must not match the empty text.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1

    @property
    def pattern(self) -> str:
        return f"({self.context})(?:{self.secret})"


GENERIC_RULES = (
    SecretRule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
FORMAT_RULES = (
    SecretRule(
        "private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", "[A-Za-z0-9+/_.=~-]{20,}", context="(?i:bearer) "),
    SecretRule("url_password", r"[^\s/@:]+(?=@)", context=r"://[^\s/@:]+:"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of every finding, ordered by start and then by rule.

    Offsets count code points from 0, and the end is exclusive. Null and empty texts have no findings,
    texts of any length are read whole, and repeated rows each get their text's findings once.
    A finding spans just its secret, or with ``whole_matches`` also the context before it.

    Pass a stored :func:`~beaconry.llm.trigrams.build_index` of the documents to try new rules without
    indexing again. Otherwise just the posting lists that the rules ask for are built.
    """
    if not rules:
        raise ValueError("there are no rules to scan for")
    queries = {
        rule: query for rule in rules if (query := build_trigram_query(rule.pattern))
    }
    matches = [_find_indexed_matches(docs, rules, queries, index)] if queries else []
    if unindexed := {rule: lit(True) for rule in rules if rule not in queries}:
        matches.append(_find_matches(select_keyed_texts(docs), rules, unindexed))

    so_far = Window.partitionBy("doc", "rank").orderBy("number")
    placed = (
        union_all(matches).distinct().withColumn("end", F.sum("advance").over(so_far))
    )
    findings = placed.filter("length >= min_length").selectExpr(
        "doc",
        f"struct(end - {'whole_length' if whole_matches else 'length'} AS start, rank, end, kind) AS span",
    )
    ordered = transform(
        sort_array(collect_list("span")),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    per_document = stage(findings.groupBy("doc").agg(ordered.alias("secrets")))
    return join_results(
        docs,
        per_document,
        lambda found: {"secrets": coalesce(found["secrets"], array())},
    )


def _find_indexed_matches(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    queries: dict[SecretRule, Query],
    index: DataFrame | None,
) -> DataFrame:
    if index is None:
        index = build_index(
            docs,
            only=sorted(
                {gram for query in queries.values() for gram in query.trigrams()}
            ),
        )
    candidates = stage(search_index(index, queries.values()))
    block, bit = document_bit()
    texts = docs.select(
        document_key().alias("doc"),
        text().alias("text"),
        block.alias("block"),
        bit.alias("bit"),
    )
    named = {
        rule: col("bitmaps")[place].bitwiseAND(col("bit")) != 0
        for place, rule in enumerate(queries)
    }
    return _find_matches(texts.join(candidates, "block"), rules, named)


def _find_matches(
    texts: DataFrame, rules: Sequence[SecretRule], applies: dict[SecretRule, Column]
) -> DataFrame:
    """A row per match: its ``whole_length``, its secret's ``length``, and its end's ``advance`` on the one before."""

    def pieces(rule: SecretRule) -> Column:
        return arrays_zip(
            split("text", rule.pattern).alias("gap"),
            regexp_extract_all("text", lit(rule.pattern), 0).alias("whole"),
            regexp_extract_all("text", lit(rule.pattern), 1).alias("context"),
        )

    def measured(rule: SecretRule) -> Column:
        return transform(
            pieces(rule),
            lambda piece, number: struct(
                lit(rules.index(rule)).alias("rank"),
                lit(rule.kind).alias("kind"),
                lit(rule.min_length).alias("min_length"),
                number.alias("number"),
                (length(piece["gap"]) + length(piece["whole"])).alias("advance"),
                length(piece["whole"]).alias("whole_length"),
                (length(piece["whole"]) - length(piece["context"])).alias("length"),
            ),
        )

    per_rule = [
        when(condition & col("text").rlike(rule.pattern), measured(rule)).otherwise(
            array()
        )
        for rule, condition in applies.items()
    ]
    return texts.select("doc", inline(concat(*per_rule))).filter("advance IS NOT NULL")
