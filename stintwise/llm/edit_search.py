"""Depth-first branch-and-bound search for the minimum-cost edits that make a conversation's roles alternate.

A well-formed conversation is either empty, or an optional system turn followed by pairs of user and assistant turns.
The search runs over a sequence of steps, each listing the available transitions between states of that grammar. A step
represents either one turn or a whole segment whose minimum-cost transitions have been precomputed.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, FINISHED = STATES = range(5)

# Maps each state to its expected role initial and the resulting state.
_EXPECTED_TRANSITIONS = {
    START: ("u", AFTER_USER),
    AFTER_SYSTEM: ("u", AFTER_USER),
    AFTER_USER: ("a", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("u", AFTER_USER),
}
_ROLE_NAMES = {"u": "user", "a": "assistant"}

# Each turn is encoded as one letter: its role's initial, or 'x' for any other role. Uppercase marks a truncated
# turn, and this code marks a turn that must be deleted.
FORCED_DELETE = "-"


class Transition(NamedTuple):
    """A state transition in one step. Within a step, the ``audit`` strings from the same state are prefix-free."""

    audit: str
    source: int
    target: int
    cost: int


# The transitions of one step, sorted by audit string.
Step = Sequence[Transition]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free, but a truncated turn that is not deleted costs ``truncated``."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Edits must cost something, and truncated turns must not be rewarded"
            )

    def _moves(self, turn_code: str, source: int) -> Iterator[Transition]:
        """Yield a turn's transitions. Inserting twice before it is never optimal; insertions commute with deletions."""
        yield Transition("D", source, source, self.delete)
        if turn_code == FORCED_DELETE:
            return
        initial = turn_code.lower()
        penalty = self.truncated * turn_code.isupper()
        if (source, initial) == (START, "s"):
            yield Transition("K", source, AFTER_SYSTEM, penalty)
        for prefix, state, base_cost in (
            ("", source, penalty),
            ("I", _EXPECTED_TRANSITIONS[source][1], penalty + self.insert),
        ):
            expected_initial, target = _EXPECTED_TRANSITIONS[state]
            edit, edit_cost = (
                ("K", 0) if initial == expected_initial else ("R", self.rerole)
            )
            yield Transition(prefix + edit, source, target, base_cost + edit_cost)

    def steps(self, turn_codes: str) -> list[Step]:
        """Build one step per turn."""
        step_by_code = {
            code: sorted(
                transition
                for state in _EXPECTED_TRANSITIONS
                for transition in self._moves(code, state)
            )
            for code in {*turn_codes}
        }
        return [step_by_code[code] for code in turn_codes]

    def closing_step(self) -> Step:
        """Build the final step, which inserts any turns needed to complete the conversation."""
        missing_turns = {START: 0, AFTER_ASSISTANT: 0, AFTER_USER: 1, AFTER_SYSTEM: 2}
        return [
            Transition("I" * count, state, FINISHED, self.insert * count)
            for state, count in missing_turns.items()
        ]


class ShortestPathSearch:
    """Finds minimum-cost paths through a sequence of steps, for any start and end state."""

    def __init__(self, steps: Sequence[Step]):
        """Precompute, per position and state, a lower bound on the remaining cost and a bitmask of reachable end states.

        The bound does not depend on the end state, so all searches share it.
        """
        self._steps = steps
        self._bounds = [[math.inf] * len(STATES) for _ in steps] + [[0] * len(STATES)]
        self._endings = [[0] * len(STATES) for _ in steps] + [
            [1 << state for state in STATES]
        ]
        for position in reversed(range(len(steps))):
            (bounds, next_bounds), (reachable, next_reachable) = (
                table[position : position + 2]
                for table in (self._bounds, self._endings)
            )
            for _, source, target, cost in steps[position]:
                bounds[source] = min(bounds[source], cost + next_bounds[target])
                reachable[source] |= next_reachable[target]

    def connects(self, start_state: int, end_state: int) -> bool:
        """Return whether ``end_state`` is reachable from ``start_state``."""
        return bool(self._endings[0][start_state] >> end_state & 1)

    def _branches(self, position: int, state: int, end_state: int) -> list[Transition]:
        reachable = self._endings[position + 1]
        return [
            transition
            for transition in self._steps[position]
            if transition.source == state
            and reachable[transition.target] >> end_state & 1
        ]

    def _dive(self, state: int, end_state: int) -> list[Transition]:
        """Build the initial incumbent by greedily taking the transition with the lowest bound."""
        path = []
        for position, bounds in enumerate(self._bounds[1:]):
            path.append(
                min(
                    self._branches(position, state, end_state),
                    key=lambda transition: transition.cost + bounds[transition.target],
                )
            )
            state = path[-1].target
        return path

    def cheapest(self, start_state: int, end_state: int) -> list[Transition]:
        """Return the minimum-cost path between two connected states, breaking ties by the smallest audit string.

        Branches are explored in audit order, so a prefix that reached a node earlier has a smaller audit string and
        dominates any later prefix that is not cheaper. Once the stack is empty, the incumbent is optimal.
        """
        best_path = self._dive(start_state, end_state)
        incumbent = compute_path_cost(best_path), audit_of(best_path)
        min_costs = [[math.inf] * len(STATES) for _ in self._bounds]
        path: list[Transition] = []
        stack = [
            (1, transition.cost, transition)
            for transition in reversed(self._branches(0, start_state, end_state))
        ]
        while stack:
            position, cost, transition = stack.pop()
            state = transition.target
            if (
                cost + self._bounds[position][state] > incumbent[0]
                or cost >= min_costs[position][state]
            ):
                continue
            min_costs[position][state] = cost
            path[position - 1 :] = [transition]
            if position < len(self._steps):
                branches = reversed(self._branches(position, state, end_state))
                stack.extend(
                    (position + 1, cost + branch.cost, branch) for branch in branches
                )
            elif (cost, audit_of(path)) < incumbent:
                incumbent = (cost, audit_of(path))
                best_path = path.copy()
        return best_path

    def as_one_step(self) -> Step:
        """Collapse the best path for each connected state pair into a transition, labeled by a letter in audit order."""
        state_pairs = [
            (start_state, end_state)
            for start_state in STATES
            for end_state in STATES
            if self.connects(start_state, end_state)
        ]
        paths = sorted((self.cheapest(*pair) for pair in state_pairs), key=audit_of)
        labeled_paths = zip(string.ascii_uppercase, paths)
        return [
            Transition(label, path[0].source, path[-1].target, compute_path_cost(path))
            for label, path in labeled_paths
        ]


def compute_path_cost(path: Sequence[Transition]) -> int:
    return sum(transition.cost for transition in path)


def audit_of(path: Sequence[Transition]) -> str:
    return "".join(transition.audit for transition in path)


def iter_output_turns(
    path: Sequence[Transition],
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each output turn's source step index (None if inserted) and new role (None if unchanged)."""
    for position, transition in enumerate(path):
        state = transition.source
        for edit in transition.audit.removeprefix("D"):
            initial, state = _EXPECTED_TRANSITIONS[state]
            yield None if edit == "I" else position, (
                None if edit == "K" else _ROLE_NAMES[initial]
            )
