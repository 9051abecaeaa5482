"""Tests that jobs reuse intermediate results instead of recomputing them."""

from __future__ import annotations

import pytest

from kinwalk.operators import forest as forests
from kinwalk.operators import neighbors, skew, walk
from kinwalk.operators.forest import Forest
from kinwalk.operators.forest_index import index_forest
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows

EDGES = brute_force.make_skewed_graph(5, n_vias=30, n_edges=90)
STEPS = brute_force.walk(EDGES, 3, 3)
TOP_K_LISTS = brute_force.top_k(
    brute_force.scores(brute_force.steps_to_links(STEPS)), 4
)


@pytest.fixture
def forest(spark) -> Forest:
    return Forest(spark.createDataFrame(STEPS, brute_force.STEPS_SCHEMA), 3, 3)


def test_forest_sizes_reuse_walk_roots(forest, monkeypatch):
    assert any(step[-1] is None for step in STEPS)
    expected = collect_rows(forests.forest_sizes(forest.links))
    monkeypatch.delattr(forests, "tree_nodes")
    assert_rows_equal(
        forests.forest_sizes(forest.links, walk.get_walk_roots(forest)), expected
    )


@pytest.mark.parametrize("share", [0.3, 0.8])
def test_large_forest_computes_paths_once_for_many_sources(
    spark, forest, monkeypatch, staged, share
):
    monkeypatch.setattr(forests, "DOUBLING_BYTES", -1)
    leaves = sorted({node for node, _ in EDGES})
    sources = leaves[: int(share * len(leaves))]
    sources_df = spark.createDataFrame(
        [(node,) for node in [*sources, sources[0], None, "no leaf"]], "node string"
    )
    actual_df = neighbors.top_k_similar(forest, 4, sources=sources_df).drop("weight")
    assert_rows_equal(
        actual_df,
        brute_force.to_ranked_rows(
            {src: TOP_K_LISTS[src] for src in sources if src in TOP_K_LISTS}
        ),
    )
    assert sum("path" in table.rows.columns for table in staged) == 1


def test_indexing_many_narrow_roots_skips_range_partitioning(
    forest, tmp_path, monkeypatch, staged
):
    paths = brute_force.paths(brute_force.steps_to_links(STEPS))
    monkeypatch.setattr(skew, "GROUP_LIMIT", len(paths) - 1)
    indexed_forest = index_forest(forest, str(tmp_path / "index"))
    assert_rows_equal(
        indexed_forest.paths,
        [(tree, leaf, path[1:]) for (tree, leaf), path in paths.items()],
    )
    assert not [table for table in staged if "slice" in table.rows.columns]
