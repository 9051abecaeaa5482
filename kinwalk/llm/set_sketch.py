"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive summary of a set.

Each element generates points with exponentially distributed gaps and assigns them to registers. A register stores
its minimum point, quantized on a log scale where smaller points map to higher values. The sketch of a union
is the register-wise maximum, and the fraction of equal registers approximates the Jaccard index of two sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from kinwalk.llm.batches import splitmix64

REGISTER_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class SetSketch:
    """Builds and compares sketches. `base` is the logarithm base; `rate` is each element's point rate per register."""

    n_registers: int = 256
    base: float = 1.001
    rate: float = 20.0

    def registers(
        self, hashes: np.ndarray, set_ids: np.ndarray, n_sets: int
    ) -> np.ndarray:
        """Compute one row of registers per set from its elements' 64-bit hashes. Duplicates have no effect.

        An element stops generating points once they can no longer lower any register's minimum in its set,
        so large sets need little more than one point per element.
        """
        min_points = np.full((n_sets, self.n_registers), np.inf)
        last_points, n_draws = np.zeros(len(hashes)), 0
        while len(hashes):
            draw_idx = np.arange(
                n_draws + 1, n_draws + 2 + n_draws // 4, dtype=np.uint64
            )
            draws = splitmix64(splitmix64(draw_idx)[:, None] + hashes).view(np.int64)
            points = -np.log(((draws & 0xFFFFFFFFFF) + 0.5) / 2**40) / (
                self.rate * self.n_registers
            )
            for point in points:
                point += last_points
                last_points = point
            register_idx = set_ids * self.n_registers + (
                (draws >> 40 & 0xFFFFFF) * self.n_registers >> 24
            )
            np.minimum.at(min_points.reshape(-1), register_idx.ravel(), points.ravel())
            active_idx = np.flatnonzero(last_points < min_points.max(axis=1)[set_ids])
            hashes = hashes[active_idx]
            set_ids = set_ids[active_idx]
            last_points = last_points[active_idx]
            n_draws += len(draw_idx)
        levels = np.floor(1 - np.log(min_points) / math.log(self.base))
        return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers for the union of two sets."""
        return np.maximum(left, right)

    def jaccard(
        self,
        left: np.ndarray,
        right: np.ndarray,
        n_left: np.ndarray,
        n_right: np.ndarray,
    ) -> np.ndarray:
        """Return the maximum-likelihood Jaccard estimate for each pair of rows, given the set cardinalities.

        The counts of higher, lower and equal registers follow a multinomial distribution. The log-likelihood is
        concave in the Jaccard index, so bisection on its derivative finds the maximum.
        """
        n_higher = (left > right).sum(axis=1)
        n_lower = (left < right).sum(axis=1)
        n_equal = self.n_registers - n_higher - n_lower
        u = n_left / (n_left + n_right)
        v = n_right / (n_left + n_right)
        low = np.zeros(len(u))
        high = np.minimum(u / v, v / u)
        for _ in range(12):
            middle = (low + high) / 2
            p_higher, dp_higher = self._chance_to_exceed(u - v * middle)
            p_lower, dp_lower = self._chance_to_exceed(v - u * middle)
            equal_term = n_equal / (1 - p_higher - p_lower)
            slope = v * dp_higher * (
                equal_term - n_higher / p_higher
            ) + u * dp_lower * (equal_term - n_lower / p_lower)
            low = np.where(slope > 0, middle, low)
            high = np.where(slope > 0, high, middle)
        return (low + high) / 2

    def _chance_to_exceed(
        self, exclusive_fraction: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(a set's register is higher) and its derivative, given the fraction of the union only in that set."""
        step = 1 - 1 / self.base
        log_base = math.log(self.base)
        return -np.log1p(-exclusive_fraction * step) / log_base, step / (
            (1 - exclusive_fraction * step) * log_base
        )

    def band_width(self, threshold: float, max_miss_rate: float) -> int:
        """Return the largest LSH band width whose false negative rate at `threshold` is at most `max_miss_rate`."""
        widths = range(1, self.n_registers + 1)
        valid_widths = [
            width
            for width in widths
            if (1 - threshold**width) ** (self.n_registers // width) <= max_miss_rate
        ]
        if not valid_widths:
            raise ValueError(
                f"{self.n_registers} registers are too few for a threshold of {threshold}"
            )
        return max(valid_widths)

    def least_estimate(self, threshold: float) -> float:
        """Return a cutoff five standard errors below `threshold`. Qualifying pairs are almost never estimated lower."""
        return (
            threshold
            - 5 * math.sqrt(threshold * (1 - threshold) / self.n_registers)
            - 1 / self.n_registers
        )
