"""Exact weights for scoring the meeting of two random walks.

Tied scores are common, and floating-point summation order could break ties nondeterministically.
Credits are therefore integers: with decay p/q and maximum depth L, a meeting at depth d contributes
p^d * q^(L-d) units of q^-L. Sums and rankings use these integers; only the output is a double.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np

FIRST_MEETING = "first"
EVERY_MEETING = "all"
# Maximum value of each SQL type used for weights.
MAX_VALUE_BY_TYPE = {"bigint": 2**63 - 1, "decimal(38, 0)": 10**38 - 1}
# The selected type must hold the sum of this many maximum weights without overflow.
HEADROOM = 256


@dataclass(frozen=True)
class Scoring:
    """Configuration of the scoring rule.

    With `meeting="first"`, a pair scores `decay ** depth` at the depth where its walks merge. With "all",
    it scores that at every depth the walks share, and each vertex is also paired with itself.
    """

    decay: float = 0.8
    meeting: str = FIRST_MEETING

    def __post_init__(self):
        if not 0 < self.decay < 1:
            raise ValueError("decay must lie strictly between 0 and 1")
        if self.meeting not in (FIRST_MEETING, EVERY_MEETING):
            raise ValueError(f"meeting must be {FIRST_MEETING!r} or {EVERY_MEETING!r}")

    @property
    def pairs_with_self(self) -> bool:
        return self.meeting == EVERY_MEETING


class Weights:
    """SQL expressions for a scoring rule on a forest of a given size.

    Credits are always exact. They use 64-bit integers where possible and 38-digit decimals otherwise.
    Settings that need more precision, such as decay 0.9 beyond depth 33, raise a `ValueError`.
    """

    def __init__(self, scoring: Scoring, n_trees: int, max_depth: int):
        decay = Fraction(str(scoring.decay))
        self.scoring = scoring
        self.n_trees = max(n_trees, 1)
        self.unit = decay.denominator**max_depth
        self.by_depth = [
            int(decay**depth * self.unit) for depth in range(1, max_depth + 1)
        ] + [0]
        self.highest = self.n_trees * self.value(1, max_depth)
        safe_types = [
            sql_type
            for sql_type, limit in MAX_VALUE_BY_TYPE.items()
            if self.highest * HEADROOM <= limit
        ]
        if not safe_types:
            raise ValueError(
                f"decay {scoring.decay} has too many digits for exact scores at depth {max_depth}"
            )
        self.sql_type = safe_types[0]

    @property
    def divisor(self) -> float:
        """The divisor that converts a sum of credits to a score."""
        return float(self.unit * self.n_trees)

    def value(self, depth: int, height: int) -> int:
        """Return the credit for walks that merge at `depth` and end at `height`, or 0 if `depth > height`."""
        credits = self.by_depth[depth - 1 : height]
        return sum(credits[:1] if self.scoring.meeting == FIRST_MEETING else credits)

    def credit(self, depth: str, height: str) -> str:
        """Build the SQL equivalent of `value`."""
        if self.scoring.meeting == FIRST_MEETING:
            return f"if({depth} <= {height}, {self.lookup(self.by_depth, f'{depth} - 1')}, 0L)"
        prefix_sums = [0, *accumulate(self.by_depth)]
        return f"({self.lookup(prefix_sums, height)} - {self.lookup(prefix_sums, f'{depth} - 1')})"

    def gain(self, depth: int, is_root: bool) -> int:
        """Return a tree node's contribution. Summing over the nodes that two paths share gives their credit."""
        if is_root or self.scoring.meeting == EVERY_MEETING:
            return self.by_depth[depth - 1]
        return self.by_depth[depth - 1] - self.by_depth[depth]

    def raw(self, weight: str) -> str:
        """Build SQL that converts a sum of credits to the total score across trees."""
        return f"double({weight}) / {float(self.unit)!r}D"

    def score(self, weight: str) -> str:
        """Build SQL that converts a sum of credits to the mean score across trees."""
        return f"double({weight}) / {self.divisor!r}D"

    def least_weight(self, score: float) -> int:
        """Return the minimum sum of credits needed to reach `score`."""
        return math.ceil(Fraction(str(score)) * self.unit * self.n_trees)

    def lookup(self, credits: list[int], position: str) -> str:
        """Build SQL that looks up a zero-based position in a constant array."""
        return f"get(cast(array({', '.join(map(str, credits))}) AS array<{self.sql_type}>), int({position}))"

    def array(self, credits: list) -> np.ndarray:
        """Convert credits to a NumPy array for use on executors, using int64 if their sums fit."""
        return np.array(credits, np.int64 if self.sql_type == "bigint" else object)
