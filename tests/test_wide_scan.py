"""Tests for the range scan that finds top-k neighbors under wide roots without materializing a row per pair."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from kinwalk.functions import leaf_ranges
from kinwalk.functions.weights import Scoring, Weights
from kinwalk.operators import root_groups, wide_scan
from kinwalk.operators.forest import Forest
from kinwalk.operators.neighbors import top_k_similar
from tests import brute_force
from tests.compare import assert_rows_equal

LINKS = brute_force.make_skewed_links(5)


@pytest.fixture
def forest(spark, monkeypatch):
    monkeypatch.setattr(root_groups, "WIDEST_ROOT", 12)
    return Forest.from_links(
        spark.createDataFrame(LINKS, brute_force.LINKS_SCHEMA)
    ).traced()


def expected_rows(links, k, decay="0.8", meeting="first", targets=None):
    return brute_force.to_ranked_rows(
        brute_force.top_k(
            brute_force.scores(links, decay, meeting == "all"), k, targets
        )
    )


@pytest.mark.parametrize(
    ("k", "decay", "meeting", "per_band"),
    [(3, "0.8", "first", 10**6), (7, "0.80001", "all", 50), (9, "0.8", "first", 30)],
)
def test_top_k_matches_brute_force_without_staging_pairs(
    forest, staged, monkeypatch, k, decay, meeting, per_band
):
    monkeypatch.setattr(wide_scan, "PATHS_PER_BAND", per_band)
    neighbors_df = top_k_similar(forest, k, Scoring(float(decay), meeting))
    assert_rows_equal(
        neighbors_df.drop("weight"), expected_rows(LINKS, k, decay, meeting)
    )
    assert 0 < max(table.count for table in staged) <= forest.leaves.count()


def test_scan_filters_by_sources_and_targets(spark, forest, monkeypatch):
    monkeypatch.setattr(wide_scan, "PATHS_PER_BAND", 4)
    sources = brute_force.ids(40)
    for targets in (brute_force.ids(60)[35:41], []):
        sources_df, targets_df = (
            spark.createDataFrame(list(zip(ids)), "node string")
            for ids in (sources, targets)
        )
        expected = [
            row
            for row in expected_rows(LINKS, 4, targets=[*targets, "no leaf"])
            if row[0] in sources
        ]
        expected += [
            (src, None, None, None)
            for src in set(sources) - {row[0] for row in expected}
        ]
        assert_rows_equal(
            top_k_similar(
                forest, 4, sources=sources_df, targets=targets_df, keep_empty=True
            ).drop("weight"),
            expected,
        )


@pytest.mark.parametrize("k", [1, 5, 8, 500])
@pytest.mark.parametrize("seed", range(3))
def test_band_with_more_leaves_than_stripes_matches_brute_force(monkeypatch, seed, k):
    monkeypatch.setattr(leaf_ranges, "_N_STRIPES", 8)
    links = brute_force.make_skewed_links(seed)
    targets = brute_force.ids(60)[::2]
    weights = Weights(Scoring(), 4, 4)
    paths = brute_force.paths(links)
    path_rows = [
        {"band": 0, "tree": tree, "leaf": leaf, "path": path[1:]}
        for (tree, leaf), path in paths.items()
    ]
    trees = (
        [row for row in path_rows if row["tree"] == tree and row["leaf"] in targets]
        for tree in range(4)
    )
    packed_trees = (
        leaf_ranges.pack_tree(pa.Table.from_pylist(tree))["packed"][0].as_py()
        for tree in trees
    )
    rows = [{"src": None, "ways": None, "packed": tree} for tree in packed_trees]
    rows += [
        {"src": src, "ways": [row for row in path_rows if row["leaf"] == src]}
        for src in {leaf for _, leaf in paths}
    ]
    weight_matrix = np.array(
        [
            [weights.value(depth, height) if depth else 0 for height in range(5)]
            for depth in range(5)
        ]
    )
    result_batches = leaf_ranges.best_in_band(
        pa.Table.from_pylist(rows).to_batches(3), weight_matrix, k, with_self=False
    )
    result_rows = pa.Table.from_batches(result_batches).to_pylist()
    actual = {
        (row["src"], rank, candidate["dst"])
        for row in result_rows
        for rank, candidate in enumerate(row["offers"], 1)
    }
    assert actual == {row[:3] for row in expected_rows(links, k, targets=targets)}
