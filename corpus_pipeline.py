"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output
of the previous stage. All stages except the last preserve the input columns, regardless of their names. Every stage
handles any text length without truncation, breaks ties by ``doc_id`` (nulls first), and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from beaconry.llm.decontamination import drop_contaminated
from beaconry.llm.documents import WORD_PATTERN
from beaconry.llm.jaccard import drop_near_duplicates, near_duplicates
from beaconry.llm.line_dedup import drop_repeated_lines, find_original_texts
from beaconry.llm.packing import pack_documents
from beaconry.llm.quality import MIN_WORDS, drop_low_quality
from beaconry.llm.queries import PACKING_TOKENIZER, read_table
from beaconry.llm.tokenizing import Tokenizer
from beaconry.storage.scratch import stage, staging_area

NEAR_DUPLICATE_PARAMS = {"width": 5, "threshold": 0.8}


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Rows are evaluated independently."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, then drop documents that are too short.

    Null and empty texts count as too short. ``n_chars`` is recomputed from the new text.
    Duplicate rows are retained for the next stage to deduplicate.
    """
    cleaned_df = drop_repeated_lines(docs).filter(
        col("text").rlike(rf"\A(?:\s*+{WORD_PATTERN}+){{{MIN_WORDS}}}")
    )
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of the first document in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Line deduplication strips the lines a near-duplicate shares with its original, leaving only the edited lines.
    Documents are therefore also compared by their full text from the data directory, where available.
    Retained documents keep their shortened text. Null and empty texts never match and are retained.
    """
    with staging_area(spark) as materialize:
        clusters = near_duplicates(
            materialize(find_original_texts(docs, read_table(spark, sf_dir))),
            **NEAR_DUPLICATE_PARAMS,
        )
        duplicate_ids = stage(clusters.filter("component_id < doc_id").select("doc_id"))
    deduplicated_df = drop_near_duplicates(docs, **NEAR_DUPLICATE_PARAMS)
    return deduplicated_df.join(
        duplicate_ids, deduplicated_df["doc_id"] == duplicate_ids["doc_id"], "anti"
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts never match.

    Duplicate rows are either all retained or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the token IDs into sequences of length 1024.

    A null or empty text yields only the end-of-document token. Columns other than the ID and text are ignored.
    """
    return pack_documents(docs, Tokenizer.from_file(PACKING_TOKENIZER))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with staging_area(spark) as materialize:
        for _, transform in cleaning_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        return stage(final_stage(spark, docs, sf_dir))
