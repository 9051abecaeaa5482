"""Find the minimum-cost edits that make conversation roles alternate, using dynamic programming over runs.

A valid conversation is either empty or an optional system message followed by user/assistant pairs, as accepted
by a four-state automaton. Each message has a matrix of state transition costs, including any preceding insertions,
that depends only on its *symbol*. The matrices compose by min-plus multiplication, so a run of identical
symbols needs one cached power-of-two matrix for each set bit of its length.

A symbol is the role's initial (`s`, `u` or `a`), or `x` for any other role. It is uppercase if the text is truncated,
and `-` if the message must be deleted. An *audit* string encodes edits by initial: Delete, Insert, Keep, Rerole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cache, reduce
from typing import NamedTuple

import numpy as np

UNUSABLE = "-"
STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

_NEXT_STATE = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
# Per state: the role assigned by an insert or rerole, and the number of insertions needed to complete a conversation.
_DUE_ROLE = ("user", "user", "assistant", "user")
_N_MISSING = (0, 2, 1, 0)

# Cost of the remaining conversation from each state, up to an additive constant.
CostToGo = tuple[float, ...]


@dataclass(frozen=True)
class EditCosts:
    """Integer edit costs. Keeping a message costs 0; `truncated` is added for each truncated message not deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if self.insert < 1 or any(
            cost < 0 or cost != int(cost) for cost in astuple(self)
        ):
            raise ValueError(
                "costs must be whole and not negative, and an insertion must cost something"
            )


class EditScript(NamedTuple):
    audit: str
    cost: int
    state: int


class RoleEditor:
    """Computes edit scripts for a fixed set of costs. Reuse an instance across conversations to share its caches.

    Cost-to-go vectors are normalized to a minimum of zero, which leaves few distinct values and keeps the caches small.
    """

    def __init__(self, costs: EditCosts = EditCosts()):
        self._costs = costs
        self.ending: CostToGo = tuple(float(n * costs.insert) for n in _N_MISSING)
        self._power, self._before, self._unroll = map(
            cache, (self._power, self._before, self._unroll)
        )

    def edit(
        self, symbols: str, state: int = START, cost_to_go: CostToGo | None = None
    ) -> EditScript:
        """Return the minimum-cost edit script, breaking ties by the ASCII order of the audit string.

        To edit a segment of a conversation, pass its initial `state` and the `cost_to_go` after it.
        If `cost_to_go` is omitted, the conversation ends here and any insertions needed to complete it are appended.
        """
        blocks = list(_split_runs_into_blocks(symbols))
        suffix_costs = [cost_to_go or self.ending]
        for block in blocks[:0:-1]:
            suffix_costs.append(self._before(*block, suffix_costs[-1]))
        scripts = []
        for block, suffix_cost in zip(blocks, reversed(suffix_costs)):
            scripts.append(self._unroll(*block, state, suffix_cost))
            state = scripts[-1].state
        scripts.append(self._inserting(0 if cost_to_go else _N_MISSING[state], state))
        return _concat_scripts(*scripts)

    def transition(self, symbols: str) -> np.ndarray:
        """Return the minimum state-to-state costs for one or more messages. Unreachable states have infinite cost."""
        return reduce(
            _min_plus,
            (self._power(*block) for block in _split_runs_into_blocks(symbols)),
        )

    def _power(self, symbol: str, level: int) -> np.ndarray:
        """Return the transition matrix for `2 ** level` messages with the same symbol."""
        if level:
            half = self._power(symbol, level - 1)
            return _min_plus(half, half)
        matrix = np.full((len(STATES), len(STATES)), np.inf)
        for state in STATES:
            for _, cost, next_state in self._choices(symbol, state):
                matrix[state, next_state] = min(matrix[state, next_state], cost)
        return matrix

    def _before(self, symbol: str, level: int, cost_to_go: CostToGo) -> CostToGo:
        return propagate_cost_to_go(self._power(symbol, level), cost_to_go)

    def _unroll(
        self, symbol: str, level: int, state: int, cost_to_go: CostToGo
    ) -> EditScript:
        if not level:
            # Candidate audit strings are prefix-free, so breaking ties locally also gives the smallest full string.
            return min(
                self._choices(symbol, state),
                key=lambda script: (
                    script.cost + cost_to_go[script.state],
                    script.audit,
                ),
            )
        first_half = self._unroll(
            symbol, level - 1, state, self._before(symbol, level - 1, cost_to_go)
        )
        return _concat_scripts(
            first_half, self._unroll(symbol, level - 1, first_half.state, cost_to_go)
        )

    def _choices(self, symbol: str, state: int) -> Iterator[EditScript]:
        """Yield candidate edits for one message. Two insertions suffice, since three reach the same state as one."""
        penalty = self._costs.truncated * symbol.isupper()
        for prefix in (self._inserting(n, state) for n in range(3)):
            yield _concat_scripts(
                prefix, EditScript("D", self._costs.delete, prefix.state)
            )
            if symbol != UNUSABLE:
                yield _concat_scripts(
                    prefix,
                    EditScript(
                        "R",
                        self._costs.rerole + penalty,
                        _state_after_expected_role(prefix.state),
                    ),
                )
            if (prefix.state, symbol.lower()) in _NEXT_STATE:
                yield _concat_scripts(
                    prefix,
                    EditScript("K", penalty, _NEXT_STATE[prefix.state, symbol.lower()]),
                )

    def _inserting(self, n: int, state: int) -> EditScript:
        for _ in range(n):
            state = _state_after_expected_role(state)
        return EditScript("I" * n, n * self._costs.insert, state)


def propagate_cost_to_go(transition: np.ndarray, cost_to_go: CostToGo) -> CostToGo:
    """Propagate `cost_to_go` backward through a transition matrix and normalize it to a minimum of zero."""
    costs = (transition + cost_to_go).min(axis=1)
    return tuple((costs - costs.min()).tolist())


def apply_edits(
    audit: str, symbols: str, state: int = START
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each output message's original index (None if inserted) and new role (None if kept as is)."""
    source_idx = 0
    for edit in audit:
        if edit == "K":
            yield source_idx, None
            state = _NEXT_STATE[state, symbols[source_idx].lower()]
        elif edit != "D":
            yield (source_idx if edit == "R" else None), _DUE_ROLE[state]
            state = _state_after_expected_role(state)
        source_idx += edit != "I"


def _split_runs_into_blocks(symbols: str) -> Iterator[tuple[str, int]]:
    """Split each run of identical symbols into `(symbol, level)` blocks of length `2 ** level`."""
    for run in re.finditer(r"(.)\1*+", symbols):
        length = run.end() - run.start()
        yield from (
            (run[1], level)
            for level in range(length.bit_length())
            if length >> level & 1
        )


def _state_after_expected_role(state: int) -> int:
    return _NEXT_STATE[state, _DUE_ROLE[state][0]]


def _min_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right).min(axis=1)


def _concat_scripts(*scripts: EditScript) -> EditScript:
    return EditScript(
        "".join(part.audit for part in scripts),
        sum(part.cost for part in scripts),
        scripts[-1].state,
    )
