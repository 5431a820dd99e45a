"""Find minimum-cost edits that restore a chunk's role order: optional system turn, then alternating user and assistant.

A conversation chunk is encoded as one symbol per row: its role initial (``s``, ``u``, ``a`` or ``x``), in upper case
if the text is truncated, or ``-`` if the row must be deleted. A cost vector holds each state's minimum cost
from a given position to the end. Only relative costs matter, so vectors are normalised to a minimum of 0.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Indexed by state: the role required of an inserted or relabelled turn, and the resulting state.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
FORCED_DELETE = "-"

CostVector = tuple[int, ...]


class EditCosts(NamedTuple):
    """Positive integer costs for each edit type, and the penalty for keeping a ``truncated`` turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    @property
    def at_end(self) -> CostVector:
        """The terminal cost vector. After the last row, only insertions can complete a conversation."""
        return (0, 2 * self.insert, self.insert, 0)


class Edit(NamedTuple):
    """A single edit operation. ``role`` is set only if the edit assigns a role to a turn."""

    letter: str
    role: str | None
    cost: int


def backward_pass(
    costs: EditCosts, symbols: str, vector: CostVector, former: CostVector | None = None
) -> CostVector | None:
    """Propagate a cost vector from the end of a chunk to its start.

    On a rerun, the previous end vector ``former`` is propagated too. Returns ``None`` as soon as the two
    converge (differ only by a constant), since results for earlier rows cannot change after that.
    """
    for symbol in reversed(symbols):
        vector = _backward_step(costs, symbol, vector)[0]
        if former and vector == (former := _backward_step(costs, symbol, former)[0]):
            return None
    return vector


@lru_cache(maxsize=4096)
def trace(
    costs: EditCosts, symbols: str, vector: CostVector, state: int
) -> tuple[tuple[tuple[Edit, ...], ...], int]:
    """Return a chunk's optimal edits per row and final state, given its initial ``state`` and end cost ``vector``."""
    backpointers = []
    for symbol in reversed(symbols):
        vector, best_transitions = _backward_step(costs, symbol, vector)
        backpointers.append(best_transitions)
    edit_script = []
    for best_transitions in reversed(backpointers):
        edits, state = best_transitions[state]
        edit_script.append(edits)
    return tuple(edit_script), state


def final_insertions(costs: EditCosts, state: int) -> tuple[Edit, ...]:
    """Return the insertions needed to complete a conversation that ends in ``state``."""
    if state in (START, AFTER_ASSISTANT):
        return ()
    return (
        Edit("I", EXPECTED_ROLE[state], costs.insert),
        *final_insertions(costs, NEXT_STATE[state]),
    )


@lru_cache(maxsize=1 << 16)
def _backward_step(
    costs: EditCosts, symbol: str, vector: CostVector
) -> tuple[CostVector, list[tuple[tuple[Edit, ...], int]]]:
    """Return the cost vector before a row and each state's cheapest transition, breaking ties by edit letters."""
    totals, best_transitions = [], []
    for state in STATES:
        candidates = (
            (sum(edit.cost for edit in edits) + vector[next_state], edits, next_state)
            for edits, next_state in _list_transitions(costs, symbol, state)
        )
        total, edits, next_state = min(candidates)
        totals.append(total)
        best_transitions.append((edits, next_state))
    return tuple(total - min(totals) for total in totals), best_transitions


def _list_transitions(
    costs: EditCosts, symbol: str, state: int
) -> list[tuple[tuple[Edit, ...], int]]:
    """List the transitions that consume a row after up to two insertions. A third reaches the same state as the first."""
    transitions, insertions = [], ()
    role_initial = symbol.lower()
    penalty = costs.truncated if symbol.isupper() else 0
    for _ in range(3):
        transitions.append(((*insertions, Edit("D", None, costs.delete)), state))
        if symbol != FORCED_DELETE:
            transitions.append(
                (
                    (
                        *insertions,
                        Edit("R", EXPECTED_ROLE[state], costs.rerole + penalty),
                    ),
                    NEXT_STATE[state],
                )
            )
        if role_initial == EXPECTED_ROLE[state][0] or (role_initial, state) == (
            "s",
            START,
        ):
            transitions.append(
                (
                    (*insertions, Edit("K", None, penalty)),
                    AFTER_SYSTEM if role_initial == "s" else NEXT_STATE[state],
                )
            )
        insertions = (*insertions, Edit("I", EXPECTED_ROLE[state], costs.insert))
        state = NEXT_STATE[state]
    return transitions
