"""Test the conversation prefix trie. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from beaconry.llm.prefix_trie import build_prefix_trie
from beaconry.llm.queries import build_prefix_report
from beaconry.llm.zfast import ZFastTrie, two_fattest
from tests.llm.dialogues import (
    Turns,
    group_by_conversation,
    generate_conversation,
    make_edge_case_turns,
    reference_prefixes,
    create_turns_df,
)


def generate_branching_conversations(
    rng: random.Random, count: int, initial_length: int
) -> Turns:
    """Generate conversations that branch from earlier ones; about a third duplicate the first one's opening turns."""
    conversations = [generate_conversation(rng, 0, initial_length)]
    for _ in range(count):
        parent = rng.choice(conversations)
        branch = parent[: rng.randint(0, len(parent))] + generate_conversation(
            rng, 0, rng.randrange(5), "ua", texts=2
        )
        conversations.append(conversations[0][:6] if rng.random() < 1 / 3 else branch)
    rng.shuffle(conversations)
    return [
        (conv_id, turn, *row[2:])
        for conv_id, rows in enumerate(conversations)
        for turn, row in enumerate(rows)
    ]


def test_two_fattest_maximizes_trailing_zero_bits():
    for high in range(1, 70):
        for low in range(high):
            assert two_fattest(low, high) == max(
                range(low + 1, high + 1), key=lambda number: number & -number
            )


@given(st.lists(st.text("ab", max_size=20), max_size=30))
def test_locate_finds_longest_common_prefix(words):
    trie = ZFastTrie(hash(""))
    for index, word in enumerate(words):
        prefix_hashes = [hash(word[:depth]) for depth in range(len(word) + 1)]
        assert trie.locate(prefix_hashes)[1] == max(
            (len(commonprefix([word, other])) for other in words[:index]), default=0
        )
        assert trie.insert(prefix_hashes).depth == len(word)
    assert len(trie.bottom_up()) <= 2 * len(set(words)) + 1


def test_report_matches_reference_prefixes(spark):
    sparse_id_turns = [
        (conv_id, 0, "user", "Same.")
        for conv_id in (-(10**12), -5, 2000, 10**5, 10**12)
    ]
    turns = [
        *make_edge_case_turns(),
        *sparse_id_turns,
        *generate_branching_conversations(random.Random(1), 150, 150),
    ]
    conversations = group_by_conversation(turns) | {5000: []}
    conv_ids = create_turns_df(
        spark, [(conv_id, 0, "", "") for conv_id in conversations]
    )
    report = build_prefix_report(create_turns_df(spark, turns), conv_ids)
    assert Counter(map(tuple, report.collect())) == reference_prefixes(conversations)


@pytest.mark.parametrize(("segment_turns", "batch_segments"), [(1, 1), (3, 5)])
def test_trie_is_independent_of_segment_and_batch_size(
    spark, segment_turns, batch_segments
):
    turns = generate_branching_conversations(random.Random(2), 120, 20)
    nodes, terminal_nodes = build_prefix_trie(
        create_turns_df(spark, turns), None, segment_turns, batch_segments
    )
    actual = nodes.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_bytes",
    )
    conversations = group_by_conversation(turns)
    assert Counter(map(tuple, actual.collect())) == Counter(
        row[:-1] for row in reference_prefixes(conversations)
    )
    depths = (
        terminal_nodes.join(nodes.select("node", "depth"), "node")
        .select("conv_id", "depth")
        .collect()
    )
    assert dict(depths) == {
        conv_id: len(rows) for conv_id, rows in conversations.items()
    }


def test_empty_input(spark):
    assert build_prefix_report(create_turns_df(spark, [])).collect() == []
