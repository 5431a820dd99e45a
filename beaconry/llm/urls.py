"""Filter pages by URL using a small set of host and path rules and a block list of any size.

The block list is encoded as a blocked Bloom filter (Putze, Sanders and Singler, 2007) and broadcast.
Most pages miss the filter and are never shuffled. Candidate matches are verified with a hash join against the list.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from beaconry.llm.documents import hint_hash_join
from beaconry.operators.relational import unique_column_name
from beaconry.storage.scratch import stage

# Each block is one cache line of eight 64-bit words. A URL sets one bit per word.
BLOCK_WORDS = 8
URLS_PER_BLOCK = 32
# Cap the filter at 32 MB. A longer list only sends more false positives to the exact join.
MAX_BLOCKS = 1 << 19

URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
TRACKING_PARAMETER = r"^(utm_[a-z]+|ref|fbclid|gclid)(=|$)|^$"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block ``verdict`` for URLs with the prefix ``path`` on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    return translate(_url_part(url, 1), ASCII_UPPERCASE, ASCII_UPPERCASE.lower())


def url_path(url: Column) -> Column:
    return _url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, default port, www or m subdomain, index page, trailing slash,
    tracking parameters and fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(
        url_host(url), r"^(?:[^@]*@)?(?:(?:www|m)\.)?|\.?(?::(?:80|443))?$", ""
    )
    path = regexp_replace(url_path(url), r"/(?:index\.html?)?$", "")
    parameters = F.filter(
        split(_url_part(url, 3), "&"),
        lambda parameter: ~parameter.rlike(TRACKING_PARAMETER),
    )
    query = nullif(concat_ws("&", sort_array(parameters)), lit(""))
    return when(_url_part(url, 1) != "", concat_ws("?", concat(host, path), query))


def filter_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add each page's ``host``, ``path``, ``listed`` flag, matching ``rule`` and ``verdict``.

    Both inputs need a ``url`` column. The longest matching rule applies, with ties broken by rule order.
    If no rule matches, listed pages are blocked and all others allowed. A null URL, or one without ``://``,
    has an empty host and path and is allowed. Each input row is returned exactly once, even if the block
    list has duplicates. Other columns are preserved unless they share a name with an output column.
    """
    key_col = unique_column_name("canonical", pages)
    temp_col = unique_column_name("mark", pages)
    blocked_urls = stage(
        block_list.select(canonical_url(col("url")).alias(key_col)).dropna().distinct()
    )
    n_blocks = min(blocked_urls.count() // URLS_PER_BLOCK + 1, max_blocks)
    block, masks = _bloom_positions(col(key_col), n_blocks)
    bloom = blocked_urls.groupBy(block.alias("block")).agg(
        array(*map(bit_or, masks)).alias("words")
    )
    bloom = broadcast(bloom.select(struct("block", "words").alias(temp_col)))

    probed = pages.withColumn(key_col, canonical_url(col("url"))).join(
        bloom, block == col(temp_col)["block"], "left"
    )
    all_bits_set = reduce(
        and_,
        (
            col(temp_col)["words"][word].bitwiseAND(mask) != 0
            for word, mask in enumerate(masks)
        ),
    )
    is_candidate = col(key_col).isNotNull() & coalesce(all_bits_set, lit(False))
    bloom_misses = (
        probed.filter(~is_candidate).drop(temp_col).withColumn("listed", lit(False))
    )
    candidates = (
        probed.filter(is_candidate)
        .drop(temp_col)
        .join(
            hint_hash_join(blocked_urls.withColumn(temp_col, lit(1))), key_col, "left"
        )
    )
    flagged = bloom_misses.unionByName(
        candidates.withColumn("listed", col(temp_col).isNotNull()).drop(temp_col)
    ).drop(key_col)

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_conditions = [
        (rule, rule.fits(col("host"), col("path"))) for rule in sorted_rules
    ]
    default_verdict = when(col("listed"), "block").otherwise("allow")
    return flagged.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    ).withColumns(
        {
            "rule": coalesce(
                *(when(condition, rule.name) for rule, condition in rule_conditions),
                lit(None).cast("string"),
            ),
            "verdict": coalesce(
                *(when(condition, rule.verdict) for rule, condition in rule_conditions),
                default_verdict,
            ),
        }
    )


def _url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), URL_PARTS, group_index)


def _bloom_positions(key: Column, n_blocks: int) -> tuple[Column, list[Column]]:
    """Return a key's block index and a single-bit mask for each word of that block."""
    bit_hash = xxhash64(lit("bits"), key)
    bit_offsets = [
        shiftright(bit_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(BLOCK_WORDS)
    ]
    return pmod(xxhash64(key), n_blocks), [
        call_function("shiftleft", expr("1L"), offset) for offset in bit_offsets
    ]
