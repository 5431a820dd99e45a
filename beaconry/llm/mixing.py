"""Mix the sources of a corpus to target weights, with built-in functions only.

Every document draws a lot from a hash. Within its source the documents line up by lot, and a prefix
sum of their sizes tells where each one starts. A source's budget is some whole epochs plus a rest,
and that rest is cut off the front of the line, exact to the word.

Lots are uniform, so equal slices of their range are equally full and no sample is needed to find them.
Each slice is sorted on its own and shifted by the sizes of the slices before it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    regexp_count,
    struct,
    when,
)

from beaconry.llm.documents import (
    WORD_PATTERN,
    document_key,
    hint_hash_join,
    words_with_whitespace,
    text,
)
from beaconry.operators.ordering import SortKey, with_row_number
from beaconry.operators.relational import (
    ROWS_PER_TASK,
    aggregate,
    collapse_duplicates,
    expand_duplicates,
    unique_column_name,
    skew_join,
    rows_per_chunk,
)
from beaconry.operators.sequences import running_total
from beaconry.storage.scratch import stage, staging_area

# Adds a ``weight`` to a table that has one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """The weights of some named sources, and a ``default`` for all others."""
    if min(default, *weights.values(), 0) < 0:
        raise ValueError("a weight cannot be negative")

    def weigh(sources: DataFrame) -> DataFrame:
        named = [
            when(col("source").eqNullSafe(lit(name)), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*named, lit(float(default))))

    return weigh


def round_robin_weights(*weights: float) -> Weights:
    """Deal the weights out in turn to the sources in the order of their names, the unnamed source last."""
    if min(weights) < 0:
        raise ValueError("a weight cannot be negative")

    def weigh(sources: DataFrame) -> DataFrame:
        turn = ((col("seq") - 1) % len(weights)).cast("int")
        ranked = with_row_number(sources, [SortKey("source").order])
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[turn]
        ).drop("seq")

    return weigh


@dataclass(frozen=True)
class MixConfig:
    """A mix of ``scale`` times the corpus, shared out by ``weights``, that repeats no source over ``max_epochs`` times.

    What a source cannot supply goes to the others by weight. If all are exhausted, the mix stays smaller.
    """

    weights: Weights
    scale: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.scale < 0 or self.max_epochs < 0:
            raise ValueError("scale and max_epochs cannot be negative")


def plan_mix(
    docs: DataFrame, recipe: MixConfig, size: Column | None = None
) -> DataFrame:
    """For every row, how much of it the mix has ``taken``, repeats counted.

    The other columns are ``doc_id``, its key ``doc``, ``source``, ``size``, and the ``source_size`` and ``target``
    of its source. What is taken of a source adds up to its target, rounded. ``size`` is by default the number
    of words, and may be any count, such as a column of tokens. The same rows and seed give the same plan.

    A null source is a source of its own. Null and empty texts and null sizes count 0 and have nothing taken,
    and texts of any length are counted whole. Repeated rows each count, and line up one after the other;
    equal lots go by key. Other columns are ignored, and an empty table gives an empty plan.
    """
    size = regexp_count(text(), lit(WORD_PATTERN)) if size is None else size
    sized = docs.select(
        # As a struct, the null source matches itself in joins.
        struct("source").alias("origin"),
        document_key().alias("doc"),
        greatest(size, lit(0)).cast("long").alias("size"),
    )
    with staging_area(docs.sparkSession) as keep:
        distinct = keep(collapse_duplicates(sized))
        totals = aggregate(
            distinct,
            ["origin"],
            "sum(size * copies) AS source_size",
            "count(*) AS n_docs",
        )
        sources = _with_budgets(
            keep(recipe.weights(totals.selectExpr("*", "origin.source"))), recipe
        )

        drawn = skew_join(distinct, sources, ["origin"], "inner").selectExpr(
            "*", f"xxhash64({recipe.seed}L, doc) AS lot"
        )
        lot_range = "floor((lot / pow(2, 64) + 0.5D) * n_ranges)"
        lined_up = keep(
            running_total(
                drawn, ["origin"], lot_range, ["lot", "doc", "size"], "size * copies"
            )
        )

        start = "running - size * (copies - copy + 1)"
        taken = f"budget DIV source_size * size + greatest(least(budget % source_size - ({start}), size), 0)"
        columns = ("doc.id AS doc_id", "doc", "source", "size", "source_size", "target")
        return stage(
            expand_duplicates(lined_up).selectExpr(
                *columns, f"IF(size > 0, {taken}, 0) AS taken"
            )
        )


def mix_sources(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The mixed corpus: each document once for every ``epoch``, counted from 0, in which :func:`plan_mix` takes it.

    The one text per source on which the budget ends is cut after its last word that fits. Texts without words
    are left out. Of rows that repeat id, text and source, one supplies the other columns for all.
    """
    key = unique_column_name("key", docs)
    share = unique_column_name("share", docs)
    shares = (
        plan_mix(docs, recipe)
        .filter("taken > 0")
        .selectExpr("*", "explode(sequence(0, (taken - 1) DIV size)) AS epoch")
        .selectExpr(
            f"struct(doc, source) AS {key}",
            f"struct(epoch, size, taken - epoch * size AS words) AS {share}",
        )
    )
    distinct = docs.withColumn(
        key, struct(document_key().alias("doc"), "source")
    ).dropDuplicates([key])
    words = col(share)["words"]
    size = col(share)["size"]
    opening = F.slice(words_with_whitespace(), 1, words)
    columns = {
        "text": when(words < size, concat_ws("", opening)).otherwise(text()),
        "epoch": col(share)["epoch"],
    }
    return (
        distinct.join(hint_hash_join(shares), key).withColumns(columns).drop(key, share)
    )


def _with_budgets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add each source's ``target``, its whole ``budget``, and into how many ranges its lots are sorted.

    Each pass closes the sources whose share exceeds their supply, and shares what is left among the others.
    """
    supply = f"{float(recipe.max_epochs)}D * source_size"
    corpus_size, n_docs = sources.selectExpr(
        "coalesce(sum(source_size), 0)", "coalesce(sum(n_docs), 0)"
    ).first()
    share, n_closed = "0D", -1
    while True:
        closed = f"{share} > {supply}"
        now_closed, supplied, open_weight = sources.selectExpr(
            f"count_if({closed})",
            f"sum(IF({closed}, {supply}, 0))",
            f"sum(IF({closed}, 0, weight))",
        ).first()
        if now_closed <= n_closed or not open_weight:
            break
        share = f"{recipe.scale * corpus_size - supplied}D * weight / {open_weight}D"
        n_closed = now_closed

    range_docs = rows_per_chunk(sources, n_docs, ROWS_PER_TASK)
    return sources.selectExpr(
        "*",
        f"least({share}, {supply}) AS target",
        f"least(floor(target + 0.5D), floor({supply})) AS budget",
        f"ceil(n_docs / {range_docs}) AS n_ranges",
    )
