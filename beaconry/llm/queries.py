"""Predefined reports, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from beaconry.llm.conversation_repair import edit_conversations
from beaconry.llm.conversations import hash_concatenated_texts
from beaconry.llm.decontamination import find_contamination
from beaconry.llm.documents import hint_hash_join, text
from beaconry.llm.jaccard import near_duplicates
from beaconry.llm.katz import KatzModel
from beaconry.llm.line_dedup import dedup_lines
from beaconry.llm.mixing import MixConfig, round_robin_weights, plan_mix
from beaconry.llm.packing import pack_documents
from beaconry.llm.prefix_trie import build_prefix_trie
from beaconry.llm.quality import evaluate_quality
from beaconry.llm.secret_scan import GENERIC_RULES, scan_secrets
from beaconry.llm.substring_dedup import remove_duplicate_substrings
from beaconry.llm.token_counts import count_tokens
from beaconry.llm.tokenizing import Tokenizer
from beaconry.llm.urls import UrlRule, filter_urls
from beaconry.operators.relational import aggregate
from beaconry.storage.scratch import create_scratch_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
MIX_CONFIG = MixConfig(round_robin_weights(3, 1, 2), scale=1.5, max_epochs=2)
# Long lists are concatenated in two stages: within chunks spanning at most this many positions or IDs, then across chunks.
_PIECE = 1 << 16

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_report_sql(name: str) -> str:
    """Load a report's reference DuckDB query from this package. The query assumes unique IDs."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality counts and result. ``base_failed`` flags those too short or too repetitive."""
    return evaluate_quality(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed, array('words', 'repeated_word_share')) AS base_failed",
        "kept",
        "array_join(failed, ',') AS failed",
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line exactly or differ by one word, and count them per document."""
    return dedup_lines(read_table(spark, data_dir)).select(
        "doc_id", "text", "n_exact_lines", "n_near_lines"
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, with a digest of the rest.

    Also count the words in duplicate passages of more than 50 words, and return ``text`` with those passages removed.
    """
    return remove_duplicate_substrings(
        read_table(spark, data_dir), min_length=400, min_words=51
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(repeats, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(repeats)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(passages, 0L, (total, span) -> total + span.end - span.start) AS n_repeated_words",
        "size(repeats) + size(passages) > 0 AS has_repeats",
        "clean_text AS text",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report connected components of near-duplicate documents, using a 0.9 Jaccard threshold on three-word shingles."""
    components = near_duplicates(read_table(spark, data_dir), width=3, threshold=0.9)
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Katz model trained on the same corpus, holding out about one seventh of it."""
    docs = read_table(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = KatzModel.fit(docs.filter(~is_held_out), create_scratch_folder(spark))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's matches as ``kind:start:end``, with counts and a digest of the generic-rule matches."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of benchmark items found in each document and their maximum containment score."""
    return find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(get(leaks, 0).containment, 0) AS containment",
        "concat_ws(',', CAST(leaks.item_id AS array<string>)) AS items",
    )


def token_report(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Report each document's size and whether it exceeds the context window. ``cache_dir`` defaults to a new directory."""
    docs = read_table(spark, data_dir).withColumn(
        "n_bytes", octet_length(text()).cast("long")
    )
    token_counts = count_tokens(
        docs,
        Tokenizer.from_file(COUNTING_TOKENIZER),
        cache_dir or create_scratch_folder(spark),
    )
    return token_counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's position in the packed training sequences, with a checksum of its token IDs."""
    return pack_documents(
        read_table(spark, data_dir), Tokenizer.from_file(PACKING_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def build_url_report(pages: DataFrame, block_list: DataFrame) -> DataFrame:
    """Report the filtering decision for each page, based on ``URL_RULES`` and a block list."""
    return filter_urls(pages, block_list, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "listed"
    )


def build_mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes under ``MIX_CONFIG``, with its source's size and target."""
    plan = plan_mix(read_table(spark, data_dir), MIX_CONFIG)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def build_repair_report(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Report fault counts, repair ``cost``, the edit script and a digest of the result for each of ``conv_ids``.

    ``gaps`` counts missing turn numbers between the first and last turn, and ``illegal`` counts invalid role transitions.
    The digest covers the repaired ``role:text`` lines. Conversations without turns get zero or empty values.
    """
    edits = edit_conversations(
        turns.select("conv_id", "turn", "role", "text")
    ).selectExpr(
        "*",
        "struct(conv_id) AS conv",
        "CASE WHEN edit = 'I' THEN '' WHEN left(role, 1) IN ('s', 'u', 'a') THEN left(role, 1) ELSE 'x' END AS initial",
    )
    faults = ("blank", "duplicate", "truncated")

    def build_concat_exprs(order_by: str) -> list[str]:
        sorted_edits = f"sort_array(collect_list(struct({order_by}, edit, initial)))"
        return [
            f"concat_ws('', {sorted_edits}.{name}) AS {name}"
            for name in ("edit", "initial")
        ]

    count_exprs = (f"count_if(fault = '{fault}') AS {fault}" for fault in faults)
    chunks = aggregate(
        edits,
        ["conv", f"position DIV {_PIECE} AS piece"],
        *count_exprs,
        "sum(cost) AS cost",
        *build_concat_exprs("position"),
    )
    totals = aggregate(
        chunks,
        ["conv"],
        *(f"sum({name}) AS {name}" for name in (*faults, "cost")),
        *build_concat_exprs("piece"),
    )
    gaps = aggregate(
        edits,
        ["conv"],
        "max(bigint(turn)) - min(turn) + 1 - count(DISTINCT turn) AS gaps",
    )
    repaired_lines = edits.filter("edit <> 'D'").selectExpr(
        "conv", "position", "coalesce(new_role, role) || ':' || text AS line"
    )

    report = conv_ids.selectExpr("struct(conv_id) AS conv").distinct()
    for summary in (totals, gaps, hash_concatenated_texts(repaired_lines, "\n")):
        report = report.join(hint_hash_join(summary), "conv", "left")
    return report.selectExpr(
        "conv.conv_id",
        *(f"coalesce({name}, 0) AS {name}" for name in ("gaps", *faults)),
        "bigint(coalesce(regexp_count(initial, '(?!su|ua|au).(?=.)'), 0)) AS illegal",
        "coalesce(cost, 0) AS cost",
        "coalesce(edit, '') AS audit",
        "coalesce(sha256, sha2('', 256)) AS repaired_sha256",
    )


def build_prefix_report(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Report each prefix trie node with a digest of the conversation IDs ending there. Each byte counts as one token."""
    nodes, terminal_nodes = build_prefix_trie(turns, conv_ids)
    id_list_expr = "concat_ws(',', CAST(sort_array(collect_list(conv_id)) AS array<string>)) AS ids"
    chunks = aggregate(
        terminal_nodes.filter("conv_id IS NOT NULL"),
        ["node", f"conv_id DIV {_PIECE} AS piece"],
        id_list_expr,
    )
    return nodes.join(
        hint_hash_join(hash_concatenated_texts(chunks, ",")), "node", "left"
    ).selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_bytes AS saved_tokens",
        "coalesce(sha256, sha2('', 256)) AS ends_sha256",
    )
