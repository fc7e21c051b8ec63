"""A state machine for valid chat role sequences, and minimum-cost repair of invalid ones.

A valid conversation has an optional system message, then alternating user and assistant messages,
and ends with the assistant. The state is the role of the latest message. A sequence of turns has a
small state-to-state cost matrix; matrices of adjacent sequences compose by min-plus multiplication.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
# Sentinel for a null or unrecognized role.
UNKNOWN = START
ROLE_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}

# The role that may follow each state. START may also be followed by SYSTEM.
_NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair. Relabeling misattributes a message, so it costs most by default."""

    merge: float = 2.0
    insert: float = 3.0
    relabel: float = 6.0
    label_unknown: float = 1.0

    def matrix(self, input_role: int) -> list[list[float]]:
        """Return the costs for a turn with `input_role`, indexed by state and assigned role."""
        return [
            [self._label(input_role, role) + self._step(s, role) for role in STATES]
            for s in STATES
        ]

    def merges(self, state: int, role: int) -> bool:
        """Return whether a turn merges into the previous message instead of starting a new one."""
        return state == role and self.merge <= self._bridging(state, role)

    def closing(self) -> np.ndarray:
        """Return the cost of ending the conversation from each state."""
        return np.array(
            [self.insert * len(missing_closing_roles(state)) for state in STATES]
        )

    def _label(self, input_role: int, role: int) -> float:
        if role == START:
            return math.inf
        return (
            0.0
            if role == input_role
            else self.label_unknown if input_role == UNKNOWN else self.relabel
        )

    def _step(self, state: int, role: int) -> float:
        return self.merge if self.merges(state, role) else self._bridging(state, role)

    def _bridging(self, state: int, role: int) -> float:
        missing_roles = missing_roles_before(state, role)
        return math.inf if missing_roles is None else self.insert * len(missing_roles)


def missing_roles_before(state: int, role: int) -> list[int] | None:
    """Return the roles of the empty messages to insert before `role`, or None if unreachable."""
    if role in (START, SYSTEM):
        return [] if (state, role) == (START, SYSTEM) else None
    return [] if _NEXT_ROLE[state] == role else [_NEXT_ROLE[state]]


def missing_closing_roles(state: int) -> list[int]:
    """Return the roles of the empty messages to append for the conversation to end validly."""
    return (
        []
        if state == ASSISTANT
        else [*missing_roles_before(state, ASSISTANT), ASSISTANT]
    )


def compose_cost_matrices(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the min-plus product of consecutive cost matrices."""
    return reduce(lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), matrices)


def find_min_cost_path(
    matrices: Sequence[np.ndarray], initial_state: int, terminal_costs: np.ndarray
) -> tuple[list[int], float]:
    """Return the optimal state after each step and the total cost. Ties go to the lower state."""
    costs_to_go = [terminal_costs]
    for matrix in reversed(matrices):
        costs_to_go.append((matrix + costs_to_go[-1]).min(axis=1))
    total_cost = float(costs_to_go.pop()[initial_state])
    states = [initial_state]
    for matrix in matrices:
        states.append(int((matrix[states[-1]] + costs_to_go.pop()).argmin()))
    return states[1:], total_cost
