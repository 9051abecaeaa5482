"""Tests that peak memory for scoring a bucket does not scale with its meeting count."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from kinwalk.functions.leaf_runs import BucketScorer


def measure_single_root_peak_memory(n_leaves: int) -> int:
    leaves = [f"{n:04}" for n in range(n_leaves)]
    array_columns = {
        "splits": [0] + [1] * (n_leaves - 1),
        "buckets": [0] * n_leaves,
        "is_target": [True] * n_leaves,
    }
    root = pa.Table.from_pylist(
        [{"bucket": 0, "height": 1, "leaves": leaves[::-1], **array_columns}]
    )
    tracemalloc.start()
    try:
        ranked = BucketScorer(
            np.array([[0, 0], [0, 4]]), 5.0, False, 2, 0
        ).score_leaves(root)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    actual = [
        (row["src"], row["n_met"], [neighbor["dst"] for neighbor in row["partners"]])
        for row in ranked.to_pylist()
    ]
    assert actual == [
        (src, n_leaves - 1, [dst for dst in leaves[:3] if dst != src][:2])
        for src in leaves
    ]
    return peak_bytes


def test_peak_memory_is_stable_when_meetings_quadruple():
    assert 1.2 * measure_single_root_peak_memory(
        1000
    ) > measure_single_root_peak_memory(2000)
