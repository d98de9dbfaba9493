"""State machine for valid chat role sequences, with minimum-cost repair of invalid ones.

A state is either the start state or the role of the last message. Each turn can transition from any state to any
role, at the minimum cost of the edits required. The optimal repair is the shortest path through these cost matrices.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

START = "start"
ALLOWED_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}
FINAL = "assistant"

# Order breaks ties between equal-cost repairs: roles listed first are preferred, starting from the last turn.
STATES = (START, "user", "assistant", "system", "tool")
ROLES = STATES[1:]
UNKNOWN = "unknown"


@dataclass(frozen=True)
class RepairCosts:
    """Costs of merging a turn into the previous message, inserting an empty message, and relabelling a known role.

    ``label`` is the cost of assigning a role to a turn whose role is unknown.
    """

    merge: float = 3
    insert: float = 4
    relabel: float = 5
    label: float = 1


class Transition(NamedTuple):
    """A state transition for one turn, which may insert empty messages or merge into the previous message."""

    cost: float
    inserted: tuple[str, ...] = ()
    merged: bool = False


def _find_min_insertions(state: str, role: str) -> tuple[str, ...] | None:
    """Return the shortest role sequence to insert between ``state`` and ``role``, or None if it is unreachable."""
    paths: list[tuple[str, ...]] = [(state,)]
    for path in paths:
        if role in ALLOWED_TRANSITIONS[path[-1]]:
            return path[1:]
        paths += [
            (*path, next_role)
            for next_role in ALLOWED_TRANSITIONS[path[-1]]
            if next_role not in path
        ]
    return None


class Automaton:
    def __init__(self, costs: RepairCosts):
        self.moves = {
            (state, role): self._move(state, role, costs)
            for state in STATES
            for role in STATES
        }
        self.closings = {
            state: (
                () if state == FINAL else (*_find_min_insertions(state, FINAL), FINAL)
            )
            for state in STATES
        }
        self.closing_costs = np.array(
            [costs.insert * len(self.closings[state]) for state in STATES], float
        )
        transition_costs = np.array(
            [[self.moves[state, role].cost for role in STATES] for state in STATES]
        )
        self.prices = {
            role: transition_costs + costs.relabel * (np.array(STATES) != role)
            for role in ROLES
        }
        self.prices[UNKNOWN] = transition_costs + costs.label

    @staticmethod
    def _move(state: str, role: str, costs: RepairCosts) -> Transition:
        insertions = _find_min_insertions(state, role)
        new_message = (
            Transition(np.inf)
            if insertions is None
            else Transition(costs.insert * len(insertions), insertions)
        )
        return (
            min(new_message, Transition(costs.merge, merged=True))
            if state == role != START
            else new_message
        )


def min_plus_product(cost_matrices: Iterable[np.ndarray]) -> np.ndarray:
    """Return the min-plus matrix product: the minimum cost between each pair of states across all steps."""
    return reduce(
        lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), cost_matrices
    )


def single_state_costs(state: int) -> np.ndarray:
    return np.where(np.arange(len(STATES)) == state, 0, np.inf)


def find_min_cost_path(
    cost_matrices: Sequence[np.ndarray], entry_state: int, exit_costs: np.ndarray
) -> tuple[list[int], float]:
    """Return the minimum-cost (Viterbi) path, including the entry and exit states, and its total cost."""
    costs = single_state_costs(entry_state)
    backpointers = np.empty((len(cost_matrices), len(STATES)), np.int8)
    for step, matrix in enumerate(cost_matrices):
        totals = costs[:, None] + matrix
        costs, backpointers[step] = totals.min(axis=0), totals.argmin(axis=0)
    costs = costs + exit_costs
    path = [int(costs.argmin())]
    for predecessors in backpointers[::-1]:
        path.append(int(predecessors[path[-1]]))
    return path[::-1], float(costs.min())
