"""Shared helpers for conversation operators.

The operators take a DataFrame of turns with integer ``conv_id`` and ``turn`` columns, a ``role`` and a ``text``.
Turns are ordered by ``turn``, nulls first, with ties broken by role and then deterministically by text. Rows with a
null ``conv_id`` form one conversation, which sorts first. A null role or text is treated as an empty string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    left,
    length,
    lit,
    sha2,
    struct,
    unhex,
)

from beaconry.llm.documents import text
from beaconry.llm.tasks import RESULT_ROWS, Batches, map_batches, iter_rows
from beaconry.operators.ordering import with_row_number
from beaconry.operators.relational import aggregate, skew_join
from beaconry.storage.scratch import Stage, stage

# Break ties on a text prefix of this length and then on the full digest, to keep sort keys small.
_SORT_PREFIX_LENGTH = 24


def role() -> Column:
    return coalesce(col("role"), lit(""))


def index_turns(
    turns: DataFrame, *columns: Column | str, keep: Stage = stage
) -> DataFrame:
    """Select the given columns and add ``seq``, a global row number across all conversations.

    ``conv`` is a null-safe join key for the conversation, and ``digest`` is a hash of the role and text.
    Sorting a long conversation is spread across tasks in proportion to its share of the rows.
    """
    keyed = turns.select(
        struct(col("conv_id").cast("bigint").alias("id")).alias("conv"),
        unhex(sha2(concat_ws(":", length(role()), role(), text()), 256)).alias(
            "digest"
        ),
        struct(
            "turn",
            role().alias("role"),
            left(text(), lit(_SORT_PREFIX_LENGTH)).alias("text"),
        ).alias("place"),
        *columns,
    )
    return with_row_number(
        keyed, ["conv.id", "place", "digest"], keep=lambda df: keep(df.drop("place"))
    )


def with_depth(turns: DataFrame) -> DataFrame:
    """Add each indexed turn's 1-based position in its conversation (``depth``) and the conversation's ``length``."""
    conv_stats = aggregate(
        turns, ["conv"], "min(seq) AS first_seq", "count(*) AS length"
    )
    return skew_join(turns, conv_stats, ["conv"], "inner").selectExpr(
        "* EXCEPT (first_seq)", "seq - first_seq + 1 AS depth"
    )


def hash_concatenated_texts(df: DataFrame, separator: str) -> DataFrame:
    """Compute the ``sha256`` of each key's texts, concatenated in order. Expects three columns: key, order and text.

    SHA-256 is sequential, so each key's texts are streamed through a single task without all being held in memory.
    """
    key_col, order_col, text_col = df.columns
    sorted_df = (
        df.repartition(key_col)
        .sortWithinPartitions(key_col, order_col)
        .select(key_col, col(text_col).cast("binary"))
    )
    schema = f"{key_col} {df.schema[key_col].dataType.simpleString()}, sha256 string"
    return map_batches(sorted_df, partial(_compute_digests, separator.encode()), schema)


def _compute_digests(separator: bytes, batches: Batches) -> Iterator[Iterator[tuple]]:
    def hash_group(group: Iterator[tuple]) -> str:
        hasher = sha256(next(group)[1])
        for _, content in group:
            hasher.update(separator + content)
        return hasher.hexdigest()

    digests = (
        (key, hash_group(group))
        for key, group in groupby(iter_rows(batches), itemgetter(0))
    )
    return (zip(*rows) for rows in batched(digests, RESULT_ROWS))
