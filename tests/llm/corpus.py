"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

# These names match the operators' temporary columns. Input columns that use them must pass through unchanged.
PASSTHROUGH_COLUMNS = (
    "doc",
    "key",
    "found",
    "spread",
    "block",
    "bit",
    "digest",
    "size",
    "start",
    "rank",
    "verdict",
    "row",
)
SYLLABLES = "ba be ko lu mi na ñe ör pa ri sa té ul vo zu 語".split()
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(ASCII_LOWER))


def generate_text(rng: random.Random, n_words: int) -> str:
    def generate_word() -> str:
        return (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    return " ".join(generate_word() for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text after ``n_edits`` random word substitutions, insertions or deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        index, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[index : index + n_deleted] = generate_text(rng, n_inserted).split()
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Build rows covering null/empty texts, null/duplicate IDs, duplicate rows, unusual whitespace and a very long text."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 90)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, "oNE"),
        (9006, "no\xa0break\x1cÉ 😀\x00 end\n\n"),
        (None, generate_text(rng, 30)),
        (None, None),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9008, generate_text(rng, 20)),
        (9008, generate_text(rng, 25)),
        (-9009, "\n".join(generate_text(rng, 3000) for _ in range(10))),
    ]


def documents(
    spark: SparkSession, rows: Rows, extra_columns: Iterable[str] = PASSTHROUGH_COLUMNS
) -> DataFrame:
    """Create a ``doc_id``/``text`` DataFrame with up to three partitions. Each extra column contains its own name."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{name: pa.array([name] * len(rows), pa.string()) for name in extra_columns},
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def collect_and_check(df: DataFrame, input_rows: Rows) -> list:
    """Collect ``df``, asserting that column names are unique and the row count and passthrough columns are unchanged."""
    output_rows = df.collect()
    assert len(output_rows) == len(input_rows)
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in output_rows for name in PASSTHROUGH_COLUMNS)
    return output_rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
