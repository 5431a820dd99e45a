"""Test secret scanning against a Python regex reference. All credentials are fake."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beaconry.llm.secret_scan import GENERIC_RULES, SecretRule, scan_secrets
from beaconry.llm.trigrams import Query, build_index, build_trigram_query
from tests.llm.corpus import (
    PASSTHROUGH_COLUMNS,
    collect_and_check,
    documents,
    make_edge_case_rows,
)

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_scan(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def holds(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.all_of else any)(holds(term, text) for term in query.terms)


def test_generic_rules_match_reference(spark):
    rng = random.Random(3)
    parts = ["token", "PassWord", "api_key", "APIKEY", "to\u212aen", "=", " : ", '"']
    parts += ["AKIA", "X7" * 4, "0f" * 6, "😀", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(200)]
    texts += [
        "secret=token: abcdefgh",
        "AKIA" + "Z" * 15,
        "é AKIA" + "Z" * 16,
        "a" * 23,
    ]
    texts += [f"é passwd='{'a' * 24}'\n" * 3000]
    rows = [
        *enumerate(texts),
        (None, "token=nullid"),
        *[(-7, "secret:twice1")] * 2,
        (-7, " secret:other1"),
    ]
    rows += make_edge_case_rows()
    for row in collect_and_check(
        scan_secrets(
            documents(spark, rows, [*PASSTHROUGH_COLUMNS, "secrets"]), GENERIC_RULES
        ),
        rows,
    ):
        assert list(map(tuple, row.secrets)) == reference_scan(row.text)


def test_detects_known_formats_with_prebuilt_index(spark):
    secrets = {
        "private_key": ("", "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n", "-----END"),
        "github": ("use ", "ghp_" + "Z" * 36, "."),
        "slack": ("", "xoxb-" + "Z" * 12, ""),
        "jwt": ("(", "eyJZZZZZZZZ.eyJZZZZZZZZ.ZZZZZZZZ", ")"),
        "bearer": ("Authorization: Bearer ", "Z" * 20, ""),
        "url_password": ("db://user:", "hunter2", "@example.com"),
    }
    docs = documents(
        spark, [(100 * n, "".join(parts)) for n, parts in enumerate(secrets.values())]
    )
    actual = scan_secrets(docs, index=build_index(docs)).collect()
    assert {
        span.kind: row.text[span.start : span.end]
        for row in actual
        for span in row.secrets
    } == {kind: secret for kind, (_, secret, _) in secrets.items()}


def test_indexed_rules_scan_only_candidate_documents(spark):
    docs = documents(spark, [(1, "key-123"), (2, "key-456")])
    rules = [SecretRule("indexed", "key-[0-9]+"), SecretRule("full", "[0-9]+")]
    actual = (
        scan_secrets(docs, rules, build_index(docs.filter("doc_id = 2")))
        .orderBy("doc_id")
        .collect()
    )
    assert [[span.kind for span in row.secrets] for row in actual] == [
        ["full"],
        ["indexed", "full"],
    ]


@pytest.mark.parametrize(
    "pattern",
    [
        "[0-9a-f]{24,}",
        "ab.cd",
        "(abc)?x",
        "abc|d",
        r"\Qabc\E",
        "[a&&[b]]cd",
        "(?iu)key",
    ],
)
def test_patterns_without_mandatory_trigrams(pattern):
    assert build_trigram_query(pattern) is None


@pytest.mark.parametrize(
    "pattern",
    ["api_?key=.+", "gh[pos]_x{2,}", "(?:Foo|bar+baz)+[^a]qux", "^ab(?!x)cd(ef)*g"],
)
@settings(deadline=None, max_examples=30)
@given(data=st.data())
def test_regex_matches_satisfy_trigram_query(pattern, data):
    assert holds(build_trigram_query(pattern), data.draw(st.from_regex(pattern)))
    assert not holds(build_trigram_query(pattern), "api key gh ab foo")


def test_empty_input(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
