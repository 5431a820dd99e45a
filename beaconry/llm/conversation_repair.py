"""Repair the role order of conversations with minimum-cost edits, using a parallel Viterbi algorithm.

All turns are sorted and split into fixed-size chunks, regardless of conversation boundaries. If a conversation
continues past a chunk, the remaining costs are unknown, so the chunk is solved speculatively. The costs soon become
independent of the initial estimate, up to a constant (Maleki, Musuvathi and Mytkowicz, "Parallelizing dynamic
programming through rank convergence", 2014), so a few fix-up passes make adjacent chunks consistent. The converged
costs then drive the forward trace, which estimates and corrects the states at chunk boundaries in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, right, rtrim, struct, when

from beaconry.llm import viterbi
from beaconry.llm.conversations import index_turns, role
from beaconry.llm.documents import hint_hash_join, text
from beaconry.llm.tasks import RESULT_ROWS, Batches, map_batches, iter_rows
from beaconry.llm.viterbi import EditCosts, CostVector
from beaconry.operators.relational import aggregate, skew_join
from beaconry.storage.scratch import Stage, stage, staging_area

CHUNK_ROWS = 256
# In a fix-up pass, up to this many adjacent chunks share a task, so updates propagate through them in one pass.
# This limits the number of passes even where costs keep depending on the initial estimate, as in a long monologue.
RELAY_CHUNKS = 4096

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
# Two insertions before a row, its own edit, and two insertions after the last row.
_EDITS_PER_ROW = 5
_NO_PREFERENCE = (0, 0, 0, 0)


class Chunk(NamedTuple):
    """The rows of one conversation within chunk ``number``, starting at sequence number ``first``.

    ``ahead`` and ``behind`` are the cost vectors at its end and start; ``entered`` and ``left`` are its entry and
    exit states.
    """

    number: int
    first: int
    symbols: str
    opens: bool
    closes: bool
    ahead: CostVector = _NO_PREFERENCE
    behind: CostVector = _NO_PREFERENCE
    entered: int = viterbi.START
    left: int = viterbi.START


_CHUNK_SCHEMA = """number long, first long, symbols string, opens boolean, closes boolean,
    ahead array<int>, behind array<int>, entered int, left int"""


class Direction(NamedTuple):
    """A propagation direction: a chunk's ``gives`` field feeds the ``takes`` field of the chunk at offset ``step``.

    Chunks with the ``source`` flag receive no value, and chunks with the ``sink`` flag send none.
    """

    step: int
    gives: str
    takes: str
    source: str
    sink: str
    rerun: Callable[[EditCosts, Chunk, CostVector | int], Chunk]


def edit_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    chunk_rows: int = CHUNK_ROWS,
    relay_chunks: int = RELAY_CHUNKS,
) -> DataFrame:
    """Return the minimum-cost edits that make each conversation valid.

    A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.

    There is one row per edit, ordered by ``position``, with its ``cost``. ``edit`` is ``K`` (keep), ``R`` (change to
    ``new_role``), ``D`` (delete) or ``I`` (insert an empty turn with ``new_role``). Ties between equal-cost repairs
    are broken lexicographically by edit letters. Roles are identified by their first letter.

    ``fault`` is the first match among ``blank`` (null, empty or whitespace-only text), ``duplicate``
    (same role and text as an earlier turn in the conversation, including duplicate rows) and ``truncated`` (no
    sentence-ending punctuation). The first two force a deletion.

    Every input row is returned with its original columns, except those overwritten by a result column; inserted
    rows have only ``conv_id`` and an empty ``text``. Conversations and texts may be of any length, and empty input
    produces no edits. See :mod:`beaconry.llm.conversations` for how nulls and ties are ordered.
    """
    if min(*costs, chunk_rows, relay_chunks) < 1:
        raise ValueError("costs and sizes must be positive")
    last_char = right(rtrim(text(), lit(WHITE_SPACE)), lit(1)).alias("ending")
    role_initial = F.left(role(), lit(1)).alias("initial")
    with staging_area(turns.sparkSession) as keep:
        indexed_turns = index_turns(
            turns, struct("*").alias("row"), role_initial, last_char, keep=keep
        )
        chunks = keep(
            map_batches(
                _split_into_chunks(indexed_turns, chunk_rows),
                partial(_solve_chunks_speculatively, costs),
                _CHUNK_SCHEMA,
            )
        )
        dependent_chunks = chunks.filter("NOT (opens AND closes)")
        for direction in (_BACKWARD, _FORWARD):
            dependent_chunks = _propagate_until_converged(
                dependent_chunks, direction, costs, relay_chunks, keep
            )
        schema = "seq long, symbol string, edits array<struct<letter: string, role: string, cost: long>>"
        scripts = map_batches(
            chunks.filter("opens AND closes").union(dependent_chunks),
            partial(_build_edit_scripts, costs),
            schema,
        )
        return stage(
            _build_edit_rows(
                indexed_turns.drop("conv", "digest").join(
                    hint_hash_join(scripts), "seq"
                ),
                turns,
            )
        )


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Apply :func:`edit_conversations` and return only the input columns. ``turn`` gives the order and has gaps."""
    columns = {name: col(f"row.{name}") for name in ("conv_id", "turn", "role", "text")}
    edits = edit_conversations(
        turns.select(struct("*").alias("row")).withColumns(columns), costs
    )
    repaired_exprs = {
        "conv_id": "conv_id",
        "turn": "position",
        "role": "coalesce(new_role, role)",
        "text": "text",
    }
    return edits.filter("edit <> 'D'").select(
        [
            (
                F.expr(repaired_exprs[name])
                if name in repaired_exprs
                else col("row")[name]
            ).alias(name)
            for name in turns.columns
        ]
    )


def _split_into_chunks(indexed_turns: DataFrame, chunk_rows: int) -> DataFrame:
    first_occurrences = aggregate(
        indexed_turns.filter("ending <> ''"),
        ["conv", "digest"],
        "min(seq) AS seq",
        "true AS may_stay",
    )
    role_expr = "IF(initial IN ('s', 'u', 'a'), initial, 'x')"
    symbol_expr = f"IF(may_stay, IF(ending IN {SENTENCE_ENDS}, {role_expr}, upper({role_expr})), '{viterbi.FORCED_DELETE}')"
    chunks = aggregate(
        indexed_turns.join(
            hint_hash_join(first_occurrences.select("seq", "may_stay")), "seq", "left"
        ),
        ["conv", f"(seq - 1) DIV {chunk_rows} AS number"],
        "min(seq) AS first",
        f"concat_ws('', sort_array(collect_list(struct(seq, {symbol_expr} AS symbol))).symbol) AS symbols",
    )
    chunk_ranges = aggregate(
        chunks, ["conv"], "min(number) AS opening", "max(number) AS closing"
    )
    return skew_join(
        chunks, hint_hash_join(chunk_ranges), ["conv"], "inner"
    ).selectExpr(
        "number",
        "first",
        "symbols",
        "number = opening AS opens",
        "number = closing AS closes",
    )


def _solve_chunks_speculatively(
    costs: EditCosts, batches: Batches
) -> Iterator[Iterator[tuple]]:
    def solve_chunk(chunk: Chunk) -> Chunk:
        ahead = costs.at_end if chunk.closes else _NO_PREFERENCE
        behind = viterbi.backward_pass(costs, chunk.symbols, ahead)
        best_state = min(
            viterbi.AFTER_ASSISTANT, viterbi.AFTER_USER, key=behind.__getitem__
        )
        return _run_forward_trace(
            costs,
            chunk._replace(ahead=ahead, behind=behind),
            viterbi.START if chunk.opens else best_state,
        )

    return (
        zip(*rows)
        for rows in batched(
            (solve_chunk(Chunk(*row)) for row in iter_rows(batches)), RESULT_ROWS
        )
    )


def _run_backward_pass(costs: EditCosts, chunk: Chunk, ahead: CostVector) -> Chunk:
    behind = (
        viterbi.backward_pass(
            costs, chunk.symbols, tuple(ahead), former=tuple(chunk.ahead)
        )
        or chunk.behind
    )
    return _run_forward_trace(
        costs, chunk._replace(ahead=ahead, behind=list(behind)), chunk.entered
    )


def _run_forward_trace(costs: EditCosts, chunk: Chunk, entered: int) -> Chunk:
    _, exit_state = viterbi.trace(costs, chunk.symbols, tuple(chunk.ahead), entered)
    return chunk._replace(entered=entered, left=exit_state)


_BACKWARD = Direction(
    -1,
    gives="behind",
    takes="ahead",
    source="closes",
    sink="opens",
    rerun=_run_backward_pass,
)
_FORWARD = Direction(
    1,
    gives="left",
    takes="entered",
    source="opens",
    sink="closes",
    rerun=_run_forward_trace,
)


def _propagate_until_converged(
    chunks: DataFrame,
    direction: Direction,
    costs: EditCosts,
    relay_chunks: int,
    keep: Stage,
) -> DataFrame:
    """Recompute chunks whose boundary input differs from their neighbour's output, until all boundaries match."""
    step, output_col, input_col, source_flag, sink_flag, _ = direction
    while True:
        # Only one conversation can cross each chunk boundary, so the join key needs no conversation id.
        boundary_values = chunks.filter(~col(sink_flag)).selectExpr(
            f"number + {step} AS number",
            f"false AS {source_flag}",
            f"`{output_col}` AS handed",
        )
        joined = chunks.join(
            hint_hash_join(boundary_values), ["number", source_flag], "left"
        ).select(*Chunk._fields, "handed")
        if joined.filter(col("handed") != col(input_col)).isEmpty():
            return chunks
        partitioned = joined.repartition(
            F.expr(f"number DIV {relay_chunks}")
        ).sortWithinPartitions(col("first") * step)
        chunks = keep(
            map_batches(
                partitioned,
                partial(_propagate_boundaries, direction, costs),
                _CHUNK_SCHEMA,
            )
        )


def _propagate_boundaries(
    direction: Direction, costs: EditCosts, batches: Batches
) -> Iterator[Iterator[tuple]]:
    def recompute_chunks() -> Iterator[Chunk]:
        previous = None
        for *fields, boundary_value in iter_rows(batches):
            chunk = Chunk(*fields)
            if (
                boundary_value is not None
                and previous
                and previous.number + direction.step == chunk.number
            ):
                boundary_value = getattr(previous, direction.gives)
            if boundary_value not in (None, getattr(chunk, direction.takes)):
                chunk = direction.rerun(costs, chunk, boundary_value)
            yield (previous := chunk)

    return (zip(*rows) for rows in batched(recompute_chunks(), RESULT_ROWS))


def _build_edit_scripts(
    costs: EditCosts, batches: Batches
) -> Iterator[Iterator[tuple]]:
    def iter_script_rows() -> Iterator[tuple]:
        for chunk in map(Chunk._make, iter_rows(batches)):
            (*script, last_edits), exit_state = viterbi.trace(
                costs, chunk.symbols, tuple(chunk.ahead), chunk.entered
            )
            script.append(
                last_edits + viterbi.final_insertions(costs, exit_state)
                if chunk.closes
                else last_edits
            )
            yield from zip(
                range(chunk.first, chunk.first + len(script)), chunk.symbols, script
            )

    return (zip(*rows) for rows in batched(iter_script_rows(), RESULT_ROWS))


def _build_edit_rows(turns_with_edits: DataFrame, turns: DataFrame) -> DataFrame:
    fault_expr = f"""CASE WHEN edit.letter = 'I' THEN NULL
                     WHEN ending = '' THEN 'blank'
                     WHEN symbol = '{viterbi.FORCED_DELETE}' THEN 'duplicate'
                     WHEN ending NOT IN {SENTENCE_ENDS} THEN 'truncated' END"""
    result_exprs = {
        "position": f"seq * {_EDITS_PER_ROW} + step",
        "edit": "edit.letter",
        "new_role": "edit.role",
        "cost": "edit.cost",
        "fault": fault_expr,
    }
    insertion_values = {"conv_id": col("row")["conv_id"], "text": lit("")}
    input_columns = [
        when(col("edit.letter") == "I", insertion_values.get(name))
        .otherwise(col("row")[name])
        .alias(name)
        for name in turns.columns
        if name.lower() not in result_exprs
    ]
    edits = turns_with_edits.selectExpr("*", "posexplode(edits) AS (step, edit)")
    return edits.select(
        *input_columns,
        *(F.expr(expr).alias(name) for name, expr in result_exprs.items()),
    )
