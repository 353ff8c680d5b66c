"""Minimum-cost edits that make conversation roles alternate, using iterative-deepening A* (IDA*).

A valid conversation is either empty, or an optional system turn followed by complete user/assistant
pairs. The search operates on a *shape* string with one character per turn: ``s``, ``u``, ``a``, or
``o`` for any other role. Upper case marks a truncated turn, and ``-`` a turn that must be deleted.
A trailing ``$`` marks the end of the conversation.

Each iteration is a depth-first search that tries edits in order of their one-letter codes and
prunes when the path cost plus the heuristic exceeds the bound (Korf, 1985). A failed state is
recorded in a transposition table with an updated lower bound on its cost (Reinefeld and Marsland,
1994), and the root's entry becomes the next bound. The first complete path therefore has minimum
cost, with ties broken by ASCII order.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf
from typing import NamedTuple

import numpy as np

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
MUST_GO, END = "-", "$"

DELETE_COST = 3
INSERT_COST = 2
REROLE_COST = 2
TRUNCATION_COST = 1

_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_MIN_EDIT_COST = min(INSERT_COST, REROLE_COST, DELETE_COST - TRUNCATION_COST)


class Repair(NamedTuple):
    """An edit script (D=delete, I=insert, K=keep, R=reassign role), its cost and its end state."""

    audit: str
    cost: int
    state: int


class EditSearch:
    """IDA* search for one shape and goal. All start states share one transposition table."""

    def __init__(self, shape: str, goal: int = AFTER_ASSISTANT) -> None:
        self._moves = [*(_MOVES[symbol] for symbol in shape), [() for _ in STATES]]
        self._table = _cost_lower_bounds(shape, goal)
        self.expansions = 0

    def cheapest(self, state: int = START) -> Repair | None:
        """Return the minimum-cost repair from ``state``, or None if the goal is unreachable."""
        while (bound := self._table[0][state]) < inf:
            if repair := self._first_within(state, bound):
                return repair
        return None

    def _first_within(self, state: int, bound: int) -> Repair | None:
        path = [("", state, bound, iter(self._moves[0][state]))]
        while 0 < len(path) < len(self._moves):
            position = len(path) - 1
            _, state, budget, pending_moves = path[-1]
            next_bounds = self._table[position + 1]
            self.expansions += 1
            for edits, cost, next_state in pending_moves:
                if cost + next_bounds[next_state] <= budget:
                    next_moves = iter(self._moves[position + 1][next_state])
                    path.append((edits, next_state, budget - cost, next_moves))
                    break
            else:
                costs = (
                    m.cost + next_bounds[m.state] for m in self._moves[position][state]
                )
                self._table[position][state] = min(costs, default=inf)
                path.pop()
        return (
            Repair("".join(step[0] for step in path), bound, path[-1][1])
            if path
            else None
        )


def apply_edits(
    shape: str, state: int, edits: str
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each output turn's source index (None if inserted) and new role (None if kept)."""
    positions = iter(range(len(shape)))
    for edit in edits:
        source_index = None if edit == "I" else next(positions)
        if edit != "D":
            role = None if edit == "K" else _expected_role(state)
            state = _TRANSITIONS[state, (role or shape[source_index])[0].lower()]
            yield source_index, role


def crossing_prices(shape: str) -> np.ndarray:
    """Return the state-to-state cost matrix for one segment of a conversation.

    The integer part of an entry is the edit cost. The fractional part encodes the edit script's
    ASCII rank among those from the same start state. None of these scripts is a prefix of another,
    so ties are broken by the first segment that differs.
    """
    goals = [AFTER_ASSISTANT] if shape.endswith(END) else STATES
    searches = [EditSearch(shape, goal) for goal in goals]
    costs = np.full((len(STATES), len(STATES)), inf)
    for state in STATES:
        repairs = filter(None, (search.cheapest(state) for search in searches))
        for rank, repair in enumerate(sorted(repairs)):
            costs[state, repair.state] = repair.cost + rank / len(STATES)
    return costs


def find_boundary_states(segment_costs: np.ndarray) -> list[int]:
    """Return the state at each segment boundary, including both ends, in the optimal repair."""
    remaining_costs = np.zeros(len(STATES))
    best_next = np.empty(segment_costs.shape[:2], np.int8)
    for segment in reversed(range(len(segment_costs))):
        totals = segment_costs[segment] + remaining_costs
        best_next[segment], remaining_costs = totals.argmin(axis=1), np.floor(
            totals.min(axis=1)
        )
    states = [START]
    for next_states in best_next:
        states.append(int(next_states[states[-1]]))
    return states


def _cost_lower_bounds(shape: str, goal: int) -> list[list[float]]:
    """Compute an admissible estimate of the cost to the goal for each position and state."""
    table = [[0 if state == goal else inf for state in STATES]]
    cost, unpaired_role, system_discount = 0, None, 0
    for turns_left, symbol in enumerate(reversed(shape), start=1):
        role = symbol.lower()
        if symbol == MUST_GO:
            cost += DELETE_COST
        elif symbol != END:
            # Count one edit per non-user/assistant role and per disjoint pair of repeated roles.
            needs_edit = role not in "ua" or role == unpaired_role
            cost += needs_edit * _MIN_EDIT_COST + symbol.isupper() * TRUNCATION_COST
            unpaired_role = None if needs_edit else role
        if role == "s":
            system_discount = _MIN_EDIT_COST
        if goal in (AFTER_USER, AFTER_ASSISTANT):
            table.append([cost - system_discount, cost, cost, cost])
        else:
            # Before the first user turn, everything is deleted except at most one system turn.
            deletions = [
                turns_left - goal + state if state <= goal else inf for state in STATES
            ]
            table.append([DELETE_COST * count for count in deletions])
    return table[::-1]


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _state_after_expected_turn(state: int) -> int:
    return _TRANSITIONS[state, _expected_role(state)[0]]


def _single_edits(state: int, symbol: str) -> Iterator[Repair]:
    if symbol == END:
        if state in (START, AFTER_ASSISTANT):
            yield Repair("", 0, AFTER_ASSISTANT)
        return
    yield Repair("D", DELETE_COST, state)
    if symbol != MUST_GO:
        penalty = symbol.isupper() * TRUNCATION_COST
        if (state, symbol.lower()) in _TRANSITIONS:
            yield Repair("K", penalty, _TRANSITIONS[state, symbol.lower()])
        yield Repair("R", REROLE_COST + penalty, _state_after_expected_turn(state))


def _moves(state: int, symbol: str) -> list[Repair]:
    """List the moves that consume one turn. Each inserts at most once; twice is never optimal."""
    insertion_moves = [
        Repair(f"I{edits}", INSERT_COST + cost, next_state)
        for edits, cost, next_state in _single_edits(
            _state_after_expected_turn(state), symbol
        )
    ]
    return sorted([*_single_edits(state, symbol), *insertion_moves])


_MOVES = {
    kind: [_moves(state, kind) for state in STATES]
    for kind in f"suaoSUAO{MUST_GO}{END}"
}
