"""Tests that the search under wide roots terminates exactly when a top-k list is provably final."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from kinwalk.functions import signature_tiles
from kinwalk.functions.weights import Scoring
from kinwalk.operators import wide_nodes, wide_search
from kinwalk.operators.forest import Forest
from kinwalk.operators.scores import build_weights
from tests import brute_force
from tests.compare import assert_rows_equal

# Weight contributed by an internal node and by a root, at each of three depths.
GAINS = [20, 100, 16, 80, 64, 64]


def make_hub_signatures(n_leaves: int, n_trees: int = 4) -> list[dict]:
    """Generate signatures for leaves that merge into one chain of wide nodes per tree at a random depth."""
    rng, leaves = random.Random(3), []
    for leaf_id in range(n_leaves):
        nodes = [
            (tree, 6 * tree + gain_idx)
            for tree in range(n_trees)
            for gain_idx in (0, 2, 5)[rng.randrange(3) :]
        ]
        leaves.append(
            {
                "leaf": f"{leaf_id:06}",
                "trees": [n[0] for n in nodes],
                "signature": [n[1] for n in nodes],
            }
        )
    return leaves


def make_hub_links(n_leaves: int, n_trees: int) -> list[tuple]:
    """Generate links for walks that stay at their start node until they move to an absorbing hub."""
    rng, links = random.Random(4), set()
    for tree in range(n_trees):
        for leaf in map(str, range(n_leaves)):
            path = [leaf] * rng.randint(1, 3) + ["hub"] * 3
            links |= {
                (tree, depth, path[depth - 1], path[depth]) for depth in (1, 2, 3)
            }
    return sorted(links)


def weight(source: dict, target: dict) -> int:
    return sum(
        GAINS[code % 6] for code in set(source["signature"]) & set(target["signature"])
    )


@pytest.mark.parametrize("kind", [np.int32, object])
@pytest.mark.parametrize("n_best", [1, 5, 400])
def test_tile_search_with_early_termination_matches_brute_force(
    monkeypatch, kind, n_best
):
    monkeypatch.setattr(signature_tiles, "FIRST_HEAD", 4)
    monkeypatch.setattr(signature_tiles, "CELLS_AT_ONCE", 256)
    leaves, expected = make_hub_signatures(300), []
    for source in leaves[:60]:
        ranked = sorted(leaves, key=lambda target: -weight(source, target))[:n_best]
        expected += [
            {"src": source["leaf"], "dst": dst["leaf"], "weight": weight(source, dst)}
            for dst in ranked
        ]
    sources = pa.Table.from_pylist(leaves[:60])
    targets = pa.Table.from_pylist(leaves[::-1])
    assert (
        signature_tiles.best_in_tile(
            sources, targets, np.array(GAINS, kind), n_best
        ).to_pylist()
        == expected
    )
    for inputs in ((sources[:0], targets), (sources, targets[:0])):
        assert not len(
            signature_tiles.best_in_tile(*inputs, np.array(GAINS, kind), n_best)
        )


def test_comparisons_per_source_plateau_and_decrease_with_tolerance(monkeypatch):
    monkeypatch.setattr(signature_tiles, "FIRST_HEAD", 8)
    original_best_cells = signature_tiles.best_cells
    block_sizes = []

    def best_cells_spy(weights, *args, **kwargs):
        block_sizes.append(weights.size)
        return original_best_cells(weights, *args, **kwargs)

    def count_comparisons(n_targets: int, tolerance: float) -> int:
        block_sizes.clear()
        leaves = pa.Table.from_pylist(make_hub_signatures(n_targets))
        signature_tiles.best_in_tile(
            leaves[:200], leaves, np.array(GAINS), 5, tolerance
        )
        return sum(block_sizes)

    monkeypatch.setattr(signature_tiles, "best_cells", best_cells_spy)
    assert (
        count_comparisons(20_000, 0) == count_comparisons(2_000, 0) < 200 * 2_000 / 10
    )
    assert count_comparisons(20_000, 0.1) < count_comparisons(20_000, 0) / 2


@pytest.mark.parametrize(
    ("decay", "meeting"), [("0.8", "first"), ("0.8000000001", "all")]
)
def test_search_prunes_sources_between_rounds_and_stays_exact(
    spark, everything_is_large, monkeypatch, decay, meeting
):
    monkeypatch.setattr(wide_nodes, "SIGNATURES_PER_RUN", 8)
    monkeypatch.setattr(wide_search, "FIRST_STRETCH", 30)
    links = make_hub_links(120, 3)
    forest = Forest.from_links(spark.createDataFrame(links, brute_force.LINKS_SCHEMA))
    search = wide_search.WideSearch(
        forest, build_weights(forest, Scoring(float(decay), meeting)), 2, None
    )
    neighbors_df = search.partners(forest.leaves).selectExpr(
        "src", "posexplode(partners) AS (before, partner)"
    )
    expected = brute_force.to_ranked_rows(
        brute_force.top_k(brute_force.scores(links, decay, meeting == "all"), 2)
    )
    assert_rows_equal(
        neighbors_df.selectExpr("src", "before + 1", "partner.dst", "partner.score"),
        expected,
    )
    n_first_round_sources, n_second_round_sources = search.n_searching
    assert 0 < n_second_round_sources < n_first_round_sources / 3
