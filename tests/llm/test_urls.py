"""Tests for URL rules, canonicalization and the exact join that follows the Bloom filter."""

from __future__ import annotations

import random
from itertools import product

import pytest

from beaconry.llm.queries import URL_RULES
from beaconry.llm.urls import MAX_BLOCKS, filter_urls
from tests.llm.corpus import PASSTHROUGH_COLUMNS, documents


def create_pages_df(spark, urls: list[str | None]):
    extra_columns = {*PASSTHROUGH_COLUMNS, "canonical", "mark", "host"}
    return documents(spark, list(enumerate(urls)), extra_columns).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


def test_applies_rules_and_blocklist(spark):
    expected = {
        "https://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://badexample.net/en/1": ("badexample.net", "/en/1", "net/", "block"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://example.net?/en/": ("example.net", "", None, "allow"),
        "https://example.com/de/"
        + "x"
        * 100_000: ("example.com", "/de/" + "x" * 100_000, "example.com/de/", "block"),
        "x://É.org/fr/a://b": ("É.org", "/fr/a://b", "org/fr/", "allow"),
        "http://spam.org/fr/listed": ("spam.org", "/fr/listed", "org/fr/", "allow"),
        "HTTP://me@WWW.spam.org:80/a/?utm_source=x&c=2&b=1#top": (
            "me@www.spam.org:80",
            "/a/",
            None,
            "block",
        ),
        "https://spam.org/a?b=1": ("spam.org", "/a", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = [
        "https://spam.org/a?b=1&c=2",
        "https://m.spam.org/a/index.html?b=1&c=2",
        "ftp://spam.org/fr/listed",
    ]
    actual = filter_urls(
        create_pages_df(spark, [*expected] * 2),
        create_pages_df(spark, [*blocklist, None, ""]),
        URL_RULES,
    ).collect()
    assert len(actual) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == expected
    assert {(row.canonical, row.mark, row.block) for row in actual} == {
        ("canonical", "mark", "block")
    }


@pytest.mark.parametrize("max_blocks", [MAX_BLOCKS, 1])
def test_blocks_only_blocklisted_urls_even_with_saturated_bloom_filter(
    spark, max_blocks
):
    urls = [f"http://example.com/{n}" for n in range(3000)]
    blocked_df = filter_urls(
        create_pages_df(spark, urls),
        create_pages_df(spark, urls[::3]),
        max_blocks=max_blocks,
    ).filter("verdict = 'block'")
    assert sorted(row.page_id for row in blocked_df.collect()) == list(
        range(0, 3000, 3)
    )


def test_empty_tables(spark):
    pages_df = create_pages_df(spark, ["http://example.com/"])
    assert filter_urls(create_pages_df(spark, []), pages_df).collect() == []
    assert [
        row.verdict
        for row in filter_urls(pages_df, create_pages_df(spark, [])).collect()
    ] == ["allow"]


@pytest.mark.parametrize("max_blocks", [MAX_BLOCKS, 1])
def test_verdicts_match_brute_force(spark, max_blocks):
    """Pages and blocklist use independently generated URL variants; about half the blocklist matches no page."""
    rng = random.Random(2)
    hosts = [
        f"{name}.{domain}"
        for name in ("example", "a.example", "badexample")
        for domain in ("net", "com", "org")
    ]
    all_pages = list(
        product(hosts, ("/en/x", "/de/x", "/fr/x", "/EN/x", "/en"), range(40))
    )

    def make_url_variant(host: str, path: str, query_id: int) -> tuple[str, str, str]:
        host = rng.choice(["", "www.", "m."]) + rng.choice([host, host.upper()])
        path += rng.choice(["", "/", "/index.html"])
        query = "&".join(rng.sample([f"id={query_id}", "page=2", "utm_source=x"], 3))
        return (
            f"{rng.choice(['http', 'HTTPS'])}://{host}{path}?{query}{rng.choice(['', '#top'])}",
            host.lower(),
            path,
        )

    blocklist = rng.sample(all_pages, 600)
    urls = []
    expected = []
    for page_id, page in enumerate(rng.sample(all_pages, 900)):
        url, host, path = make_url_variant(*page)
        matching_rules = (
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        )
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        verdict = rule.verdict if rule else "block" if page in blocklist else "allow"
        urls.append(url)
        expected.append(
            (page_id, host, path, rule and rule.name, page in blocklist, verdict)
        )

    blocklist_df = create_pages_df(
        spark, [make_url_variant(*page)[0] for page in blocklist]
    )
    actual_df = filter_urls(
        create_pages_df(spark, urls), blocklist_df, URL_RULES, max_blocks
    )
    assert (
        sorted(
            actual_df.select(
                "page_id", "host", "path", "rule", "listed", "verdict"
            ).collect()
        )
        == expected
    )
