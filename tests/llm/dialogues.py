"""Synthetic chat turns and pure-Python reference implementations of the conversation operators."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Turns = list[tuple[int | None, int | None, str | None, str | None]]

# These names match the operators' temporary columns.
PASSTHROUGH_COLUMNS = (
    "conv",
    "seq",
    "digest",
    "place",
    "row",
    "origin",
    "depth",
    "ending",
    "size",
)


def generate_conversation(
    rng: random.Random,
    conv_id: int | None,
    n_turns: int,
    role_codes: str = "uuaas?",
    texts: int = 10**6,
) -> Turns:
    role_names = {"u": "user", "a": "assistant", "s": "system", "?": "tool"}
    return [
        (
            conv_id,
            turn,
            role_names[rng.choice(role_codes)],
            f"né {rng.randrange(texts)}{rng.choice(['.', '!', '? ', ''])}",
        )
        for turn in range(n_turns)
    ]


def make_edge_case_turns() -> Turns:
    """Build turns covering nulls in every column, empty and very long texts, ties, gaps and duplicate rows."""
    return [
        (None, 0, "user", "No id."),
        (None, None, None, None),
        (901, None, "user", "First."),
        (901, None, "assistant", "Tied."),
        (901, 7, "", "No role.\x0b\n"),
        (902, 0, "user", ""),
        (902, 1, "assistant", " \t\r\n"),
        (903, 3, "user", "Twice."),
        (903, 3, "user", "Twice."),
        (903, 3, "user", "Also third."),
        (903, 9, "agent", "語 " * 200_000 + "\xa0"),
        (-904, 0, "system", "Alone."),
    ]


def create_turns_df(
    spark: SparkSession,
    turns: Turns,
    extra_columns: Iterable[str] = PASSTHROUGH_COLUMNS,
) -> DataFrame:
    schema = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    columns = {
        name: pa.array([row[index] for row in turns], dtype)
        for index, (name, dtype) in enumerate(schema.items())
    }
    columns |= {
        name: pa.array([name] * len(turns), pa.string()) for name in extra_columns
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def group_by_conversation(turns: Turns) -> dict[int | None, list[tuple]]:
    """Return the sorted ``(turn, role, text)`` tuples for each conversation ID."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(rows, key=lambda row: (row[0] is not None, row))
        for key, rows in conversations.items()
    }


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reference_repair(rows: list[tuple]) -> tuple:
    """Compute the expected repair report values using best-first search over all edit scripts."""
    defects, messages = [], [row[1:] for row in rows]
    for index, (role, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        defect_flags = {
            "blank": not last_char,
            "duplicate": (role, text) in messages[:index],
            "truncated": last_char not in ".!?",
        }
        defects.append(
            next((defect for defect in defect_flags if defect_flags[defect]), None)
        )

    frontier, visited = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, index, repaired = heappop(frontier)
        role_codes = "".join(role[:1] or "x" for role, _ in repaired)
        if index == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            break
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (index, role_codes[-1:]) in visited
        ):
            continue
        visited.add((index, role_codes[-1:]))
        transitions = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(rows):
            transitions.append((4, "D", 1, []))
        if index < len(rows) and defects[index] in (None, "truncated"):
            penalty = 3 * bool(defects[index])
            transitions.append((penalty, "K", 1, [messages[index]]))
            transitions += [
                (3 + penalty, "R", 1, [(role, messages[index][1])])
                for role in ("user", "assistant")
            ]
        for edit_cost, edit_code, n_consumed, emitted in transitions:
            heappush(
                frontier,
                (
                    cost + edit_cost,
                    edit_script + edit_code,
                    index + n_consumed,
                    (*repaired, *emitted),
                ),
            )

    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(messages)
        ),
        cost,
        edit_script,
        digest("\n".join(f"{role}:{text}" for role, text in repaired)),
    )


def reference_prefixes(conversations: dict[int | None, list[tuple]]) -> Counter:
    """Compute the expected prefix report rows by listing the conversations that share each prefix."""
    messages = {
        conv_id: tuple(row[1:] for row in rows)
        for conv_id, rows in conversations.items()
    }
    ids_by_prefix = defaultdict(list)
    for conv_id in sorted(messages, key=lambda conv_id: (conv_id is not None, conv_id)):
        for depth in range(len(messages[conv_id]) + 1):
            ids_by_prefix[messages[conv_id][:depth]].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts = Counter()
    saved_bytes = Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += prefix not in child_counts
            saved_bytes[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            )
    return Counter(
        (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_bytes[prefix],
            digest(
                ",".join(
                    str(conv_id)
                    for conv_id in ids
                    if conv_id is not None and messages[conv_id] == prefix
                )
            ),
        )
        for prefix, ids in ids_by_prefix.items()
    )
