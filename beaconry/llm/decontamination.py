"""Find the items of a test set inside training documents, with built-in functions only.

A short item shares little of a long document, so a MinHash of fixed length would miss it. As in LSH
Ensemble (Zhu, Nargesian, Pu and Miller, 2016), both sides are partitioned by size, and the search is
tuned for each pair of partitions. Signatures are one-permutation MinHashes (Li, Owen and Zhang, 2012):
the hash range is cut into bins, and each bin keeps its least shingle hash. Larger documents and
smaller items get more bins. Bins nest, so one signature serves all partitions of the items.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from math import ceil, comb, expm1

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    xxhash64,
)

from beaconry.llm.documents import (
    join_results,
    bind,
    document_key,
    select_keyed_texts,
    map_sliding_windows,
)
from beaconry.operators.relational import (
    aggregate,
    evaluate_once,
    unique_column_name,
    union_all,
)
from beaconry.storage.scratch import Stage, stage, staging_area

# The shingles of a test set, and the keys of the documents that match it, are broadcast up to this many bytes.
BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 64
MAX_VOTES = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.5,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Add ``leaks``: the ``item_id`` and ``containment`` of the benchmark items that a document holds, best first.

    The benchmark has an integer ``item_id`` and a ``text``. Words are runs of letters and digits in lower
    case. Containment is the exact share of an item's distinct shingles of ``width`` words that occur
    in the document, and must reach ``threshold``. An item that just reaches it is missed with a
    chance of at most ``miss_rate``; fuller copies far more rarely.

    An item with fewer words than ``width`` is a single shingle of its own length. Texts without words, null ones
    included, match nothing. Repeated items count once, and repeated documents each get the same leaks.
    """
    leaks = _find_leaks(docs, benchmark, width, threshold, miss_rate)
    return join_results(
        docs, leaks, lambda found: {"leaks": coalesce(found["leaks"], array())}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.5,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """The rows in which :func:`find_contamination` finds no leak, with their own columns only."""
    key = unique_column_name("key", docs)
    leaking = _find_leaks(docs, benchmark, width, threshold, miss_rate).select(
        col("doc").alias(key)
    )
    return docs.join(_broadcast_if_small(leaking), document_key() == col(key), "anti")


def _find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    threshold: float,
    miss_rate: float,
) -> DataFrame:
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")
    items = select_keyed_texts(
        benchmark.selectExpr("item_id AS doc_id", "text")
    ).distinct()
    own_width = F.least(F.size(_words()), lit(width))
    widths = [
        words for (words,) in items.select(own_width).distinct().collect() if words
    ] or [width]
    with staging_area(docs.sparkSession) as keep:
        leaks = union_all(
            _find_containment_pairs(
                select_keyed_texts(docs),
                items.filter(own_width == words),
                words,
                threshold,
                miss_rate,
                keep,
            )
            for words in widths
        )
        best_first = "sort_array(collect_list(struct(-shared / size AS rank, item.id)))"
        listed = f"transform({best_first}, leak -> struct(leak.id AS item_id, -leak.rank AS containment)) AS leaks"
        return stage(aggregate(leaks, ["doc"], listed))


def _find_containment_pairs(
    texts: DataFrame,
    items: DataFrame,
    width: int,
    threshold: float,
    miss_rate: float,
    keep: Stage,
) -> DataFrame:
    """The pairs of ``doc`` and ``item`` that reach the threshold, with the item's ``size`` and what is ``shared``."""
    items = keep(_explode_item_shingles(items, width))
    partitions = (
        items.groupBy("size_class")
        .agg(F.sum(octet_length("shingle") + ROW_OVERHEAD_BYTES))
        .collect()
    )
    if sum(size for _, size in partitions) <= BROADCAST_BYTES:
        items = broadcast(items)
    plans = {
        size_class: tune_search_params(ceil(threshold * 2**size_class), miss_rate)
        for size_class, _ in partitions
    }
    candidates = keep(_find_candidate_pairs(texts, items, width, plans or {0: (0, 1)}))

    suspects = texts.join(_broadcast_if_small(candidates.select("doc")), "doc", "semi")
    shingles = suspects.select(
        "doc", explode(array_distinct(_build_shingles(width))).alias("shingle")
    )
    shared = aggregate(
        shingles.join(items, "shingle"),
        ["doc", "item", "size"],
        "count(DISTINCT shingle) AS shared",
    )
    return shared.join(candidates, ["doc", "item"], "semi").filter(
        col("shared") / col("size") >= threshold
    )


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Leaks are usually so rare that the texts need not be shuffled to meet them."""
    return (
        broadcast(keys)
        if keys.count() * ROW_OVERHEAD_BYTES <= BROADCAST_BYTES
        else keys
    )


def tune_search_params(shared: int, miss_rate: float) -> tuple[int, int]:
    """The search for items that share at least so many shingles with a document, as (detail, votes).

    A document gets ``2 ** detail`` bins per shingle, and is a candidate if ``votes`` of its minima are the item's.
    """
    votes = min(max(shared // 4, 1), MAX_VOTES)

    def missed(detail: int) -> float:
        load = 2.0**-detail
        least = -expm1(-load) / load
        return sum(
            comb(shared, hits) * least**hits * (1 - least) ** (shared - hits)
            for hits in range(votes)
        )

    return next(detail for detail in count(-20) if missed(detail) <= miss_rate), votes


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _build_shingles(
    width: int,
    of_window: Callable[[Column], Column] = lambda words: concat_ws(" ", words),
) -> Column:
    return bind(_words(), lambda bound: map_sliding_windows(bound, width, of_window))


def _explode_item_shingles(items: DataFrame, width: int) -> DataFrame:
    sets = items.select(
        col("doc").alias("item"),
        array_distinct(_build_shingles(width)).alias("shingles"),
    )
    return sets.selectExpr(
        "item",
        "inline(transform(shingles, shingle -> struct(shingle, size(shingles) AS size)))",
    ).selectExpr("*", "length(bin(size)) - 1 AS size_class")


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, width: int, plans: dict[int, tuple[int, int]]
) -> DataFrame:
    """The pairs of ``doc`` and ``item`` for which enough of the document's minima are shingles of the item."""

    def least_in_bin(detail: int | str) -> str:
        return f"shiftrightunsigned(step, 64 - least(greatest(doc_class + {detail}, 1), 64)) <> 0"

    # Apart from the lambdas, sorting and pairing run as generated code on plain numbers.
    unordered = texts.select(
        "doc", explode(array(_build_shingles(width, xxhash64))).alias("hashes")
    )
    hashes = (
        unordered.selectExpr(
            "doc",
            evaluate_once(
                hash="sort_array(hashes)", doc_class="length(bin(size(hashes)))"
            ),
        )
        .selectExpr("*", "array_prepend(hash, ~get(hash, 0)) AS below")
        .selectExpr("doc", "doc_class", "inline(arrays_zip(hash, below))")
    )
    finest = max(detail for detail, _ in plans.values())
    signatures = hashes.selectExpr(
        "doc", "doc_class", "hash", "hash ^ below AS step"
    ).filter(least_in_bin(finest))

    cases = " ".join(
        f"WHEN {key} THEN struct({plan[0]} AS detail, {plan[1]} AS votes)"
        for key, plan in plans.items()
    )
    index = items.selectExpr(
        "item",
        "xxhash64(split(shingle, ' ')) AS hash",
        f"CASE size_class {cases} END AS plan",
    )
    collisions = signatures.join(index, "hash").filter(least_in_bin("plan.detail"))
    tallies = aggregate(
        collisions, ["doc", "item"], "count(*) >= min(plan.votes) AS enough"
    )
    return tallies.filter("enough").drop("enough")
