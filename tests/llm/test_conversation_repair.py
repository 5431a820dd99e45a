"""Tests for conversation repair. All chat turns are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pytest

from beaconry.llm import viterbi
from beaconry.llm.conversation_repair import edit_conversations, repair_conversations
from beaconry.llm.queries import build_repair_report
from tests.llm.dialogues import (
    PASSTHROUGH_COLUMNS,
    group_by_conversation,
    generate_conversation,
    make_edge_case_turns,
    reference_repair,
    create_turns_df,
)


def test_short_chunks_get_min_cost_script_with_lexicographic_tie_break():
    costs = viterbi.EditCosts()
    for symbols in (
        "".join(letters)
        for length in range(5)
        for letters in product("suaxUA-", repeat=length)
    ):
        texts = (
            "" if symbol == "-" else f"{index}{'.' * symbol.islower()}"
            for index, symbol in enumerate(symbols)
        )
        rows = list(zip(range(len(symbols)), symbols.lower(), texts))
        script, state = viterbi.trace(costs, symbols, costs.at_end, viterbi.START)
        edits = [
            *(edit for edits in script for edit in edits),
            *viterbi.final_insertions(costs, state),
        ]
        assert (
            sum(edit.cost for edit in edits),
            "".join(edit.letter for edit in edits),
        ) == reference_repair(rows)[5:7]


def test_backward_pass_rerun_stops_on_convergence():
    costs = viterbi.EditCosts()
    initial_guess = (0, 0, 0, 0)
    assert (
        viterbi.backward_pass(costs, "uauaua", costs.at_end, former=initial_guess)
        is None
    )
    assert viterbi.backward_pass(
        costs, "uuuuuu", costs.at_end, former=initial_guess
    ) != viterbi.backward_pass(costs, "uuuuuu", initial_guess)


def test_repair_report_matches_reference(spark):
    rng = random.Random(1)
    turns = [*make_edge_case_turns(), *generate_conversation(rng, 1000, 700, texts=400)]
    turns += [
        row
        for conv_id in range(200)
        for row in generate_conversation(rng, conv_id, rng.randrange(1, 9), texts=4)
    ]
    conversations = group_by_conversation(turns) | {5000: []}
    conv_ids = create_turns_df(
        spark, [(conv_id, 0, "", "") for conv_id in conversations] * 2
    )
    report = build_repair_report(create_turns_df(spark, turns), conv_ids).collect()
    assert len(report) == len(conversations)
    assert {row[0]: row[1:] for row in report} == {
        key: reference_repair(rows) for key, rows in conversations.items()
    }


@pytest.mark.parametrize(("chunk_rows", "relay_chunks"), [(1, 50), (7, 6)])
def test_fix_up_passes_merge_chunks_without_convergence(
    spark, chunk_rows, relay_chunks
):
    rng = random.Random(2)
    user_only_turns = [(1, turn, "user", f"Line {turn}.") for turn in range(121)]
    duplicate_turns = [
        (2, 0, "system", "Hello."),
        *[(2, 1, "user", "Again.")] * 60,
        (2, 2, "system", "Bye."),
    ]
    turns = [
        *user_only_turns,
        *duplicate_turns,
        *generate_conversation(rng, 3, 90),
        *generate_conversation(rng, None, 20),
    ]
    edits = edit_conversations(
        create_turns_df(spark, turns), chunk_rows=chunk_rows, relay_chunks=relay_chunks
    )
    edits = edits.orderBy("position").collect()
    for conv_id, rows in group_by_conversation(turns).items():
        conv_edits = [edit for edit in edits if edit.conv_id == conv_id]
        assert (
            sum(edit.cost for edit in conv_edits),
            "".join(edit.edit for edit in conv_edits),
        ) == reference_repair(rows)[5:7]
    assert all(
        edit[name] == (None if edit.edit == "I" else name)
        for edit in edits
        for name in PASSTHROUGH_COLUMNS
    )


def test_repair_preserves_columns_and_respects_edit_costs(spark):
    turns = create_turns_df(
        spark,
        [(1, 0, "user", "Hi."), (1, 1, "user", "Yes?"), (1, 2, "user", " ")],
        ["cost", "row"],
    )

    def run_repair(**costs: int) -> list[tuple]:
        repaired_df = repair_conversations(turns, viterbi.EditCosts(**costs))
        assert repaired_df.columns == turns.columns
        return [row[2:] for row in repaired_df.orderBy("turn").collect()]

    assert run_repair() == [
        ("user", "Hi.", "cost", "row"),
        ("assistant", "Yes?", "cost", "row"),
    ]
    assert [row[:3] for row in run_repair(insert=1)][1::2] == [
        ("assistant", "", None)
    ] * 2


def test_empty_input_returns_empty_report(spark):
    empty_df = create_turns_df(spark, [])
    assert build_repair_report(empty_df, empty_df).collect() == []
