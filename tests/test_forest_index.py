"""Tests that an indexed forest returns the same results as an unindexed one while scanning few rows."""

from __future__ import annotations

from itertools import groupby

import pytest

from kinwalk.functions.weights import Scoring
from kinwalk.operators import forest_index, skew, threshold_merge
from kinwalk.operators.forest import Forest, ancestor_paths, subtree_leaves
from kinwalk.operators.forest_index import IndexedForest, index_forest
from kinwalk.operators.neighbors import neighbors_of, top_k_similar
from kinwalk.operators.scores import build_weights
from kinwalk.operators.threshold_merge import ThresholdMerge
from kinwalk.sources import keyed_table
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows
from tests.effort import count_jobs, count_scanned_rows

NODES_SCHEMA = "tree int, depth int, node string"
REACHABLE_LINKS = brute_force.make_skewed_links(5)
LINKS = [*REACHABLE_LINKS, (0, 3, "from nowhere", "to nowhere")]
PATHS = brute_force.paths(LINKS)
NODE_LEAF_PAIRS = sorted(
    ((tree, *step), leaf)
    for (tree, leaf), path in PATHS.items()
    for step in enumerate(path)
)
LEAVES_BY_NODE = {
    node: [leaf for _, leaf in rows]
    for node, rows in groupby(NODE_LEAF_PAIRS, lambda row: row[0])
}
SOURCES = [*brute_force.ids(20), "alone", "pair a"]


@pytest.fixture(scope="module")
def bare(spark) -> Forest:
    return Forest.from_links(spark.createDataFrame(LINKS, brute_force.LINKS_SCHEMA))


@pytest.fixture(scope="module")
def indexed(spark, bare, tmp_path_factory) -> IndexedForest:
    """Build the index with low limits to simulate large roots, then open it by path in a new session."""
    path = str(tmp_path_factory.mktemp("index"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "GROUP_LIMIT", 4)
        patch.setattr(forest_index, "PAGE_LEAVES", 4)
        index_forest(bare, path)
    return IndexedForest(spark.newSession(), path)


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory) -> IndexedForest:
    """Index 3 trees of 60,000 leaves each, merged in groups of 4 and then 16. The first 40,000 share one root."""
    trees = spark.range(60_000).selectExpr("id", "explode(sequence(0, 2)) AS tree")
    levels = [
        trees.selectExpr(
            "tree",
            "1 AS depth",
            "string(id) AS child",
            "string((id + tree) DIV 4) AS parent",
        ),
        trees.filter("id <= 15000").selectExpr(
            "tree", "2", "string(id)", "string(id DIV 4)"
        ),
        trees.filter("id < 2500").selectExpr("tree", "3", "string(id)", "'hub'"),
    ]
    forest = Forest(levels[0].union(levels[1]).union(levels[2]), 3, 3)
    return index_forest(forest, str(tmp_path_factory.mktemp("large")))


def nodes(forest: Forest, node_ids: list[str]):
    return forest.links.sparkSession.createDataFrame(
        [(node_id,) for node_id in node_ids], "node string"
    )


def best(
    k: int, decay: str = "0.8", meeting: str = "first", targets=None
) -> list[tuple]:
    lists = brute_force.top_k(
        brute_force.scores(LINKS, decay, meeting == "all"), k, targets
    )
    no_neighbor_rows = [(src, None, None, None) for src in SOURCES if not lists[src]]
    return (
        brute_force.to_ranked_rows({src: lists[src] for src in SOURCES})
        + no_neighbor_rows
    )


def test_subtree_leaves_form_contiguous_range_within_root(indexed, bare):
    labels = {row[:3]: row[3:] for row in collect_rows(indexed.labels)}
    assert labels.keys() == LEAVES_BY_NODE.keys() and not bare.is_traced
    for (tree, depth, node), (root, root_depth, first_pos, n_leaves) in labels.items():
        leaves = LEAVES_BY_NODE[tree, depth, node]
        assert sorted(labels[tree, 0, leaf][2] for leaf in leaves) == list(
            range(first_pos, first_pos + n_leaves)
        )
        assert (
            PATHS[tree, leaves[0]][root_depth:] == [root]
            and labels[tree, root_depth, root][2] == 0
        )
    assert_rows_equal(indexed.links, REACHABLE_LINKS)


def test_ancestor_and_leaf_lookups_use_only_the_index(indexed):
    ancestors = [
        (leaf, tree, *step)
        for (tree, leaf), path in PATHS.items()
        for step in enumerate(path)
        if step[0]
    ]
    expected = [row for row in ancestors if row[0] in SOURCES]
    assert_rows_equal(indexed.ancestors([*SOURCES, "no leaf"]), expected)
    assert_rows_equal(
        ancestor_paths(indexed, nodes(indexed, SOURCES)).select(
            "leaf", "tree", "depth", "node"
        ),
        expected,
    )
    for node in [(1, 2, ""), (2, 1, "pair a"), (0, 0, "a'\\\t"), (0, 3, "to nowhere")]:
        assert sorted(
            leaf for _, leaf in collect_rows(indexed.leaves_below(*node))
        ) == LEAVES_BY_NODE.get(node, [])


@pytest.mark.parametrize("kind", ["bare", "indexed"])
def test_subtree_leaves_for_requested_nodes(request, kind, staged):
    forest = request.getfixturevalue(kind)
    spark = forest.links.sparkSession
    query_nodes = [
        *list(LEAVES_BY_NODE)[::3],
        (0, 3, "to nowhere"),
        (9, 1, ""),
        (0, 99, ""),
        (0, 1, None),
        (1, 2, ""),
        (1, 2, ""),
    ]
    expected = [
        (*node, LEAVES_BY_NODE[node], len(LEAVES_BY_NODE[node]))
        for node in set(query_nodes) & LEAVES_BY_NODE.keys()
        if node[1]
    ]
    assert_rows_equal(
        subtree_leaves(forest, spark.createDataFrame(query_nodes, NODES_SCHEMA)),
        expected,
    )

    staged.clear()
    subtree_df = subtree_leaves(
        forest, spark.createDataFrame([(2, 1, "pair a")], NODES_SCHEMA)
    )
    assert_rows_equal(subtree_df, [(2, 1, "pair a", ["pair a", "pair b"], 2)])
    assert max(table.count for table in staged) <= 2


@pytest.mark.parametrize(
    ("k", "decay", "meeting"), [(3, "0.8", "first"), (500, "0.80001", "all")]
)
def test_lookups_match_brute_force(indexed, k, decay, meeting):
    result_df = neighbors_of(
        indexed, [*SOURCES, "no leaf", "End"], k, Scoring(float(decay), meeting)
    )
    assert_rows_equal(result_df, best(k, decay, meeting))


def test_lookup_falls_back_to_join_for_many_sources(indexed, monkeypatch):
    monkeypatch.setattr(threshold_merge, "MOST_LISTS", 8)
    monkeypatch.setattr(keyed_table, "FEW_KEYS", 2)
    assert_rows_equal(neighbors_of(indexed, [*SOURCES, "no leaf"], 4), best(4))


@pytest.mark.parametrize(
    ("k", "meeting", "targets"),
    [(1, "first", None), (2, "all", brute_force.ids(60)[9:])],
)
def test_early_termination_does_not_change_results(
    indexed, monkeypatch, k, meeting, targets
):
    for name, value in (("FIRST_HEAD", 6), ("GROWTH", 4), ("LOOKUP_COST", 1)):
        monkeypatch.setattr(threshold_merge, name, value)
    sources_df = nodes(indexed, SOURCES)
    targets_df = targets and nodes(indexed, targets)
    result_df = top_k_similar(
        indexed, k, Scoring(0.5, meeting), sources_df, targets_df, keep_empty=True
    )
    assert_rows_equal(result_df.drop("weight"), best(k, "0.5", meeting, targets))


def test_single_source_lookup_runs_few_jobs_and_scans_few_pages(spark, large, staged):
    lookups = []
    assert (
        count_jobs(
            spark,
            lambda: lookups.append(neighbors_of(large, ["50001"], 1))
            or lookups[0].collect(),
        )
        < 10
    )
    assert_rows_equal(lookups[0], [("50001", 1, "50000", 0.8)])
    # Each table has 180,000 rows. Allow two pages per key, since its rows may cross a page boundary.
    assert (
        0
        < count_scanned_rows(large.ancestors(["50001"]))
        <= 2 * keyed_table.ROWS_PER_PAGE
    )
    assert (
        0
        < count_scanned_rows(lookups[0])
        <= 2 * keyed_table.ROWS_PER_PAGE * large.n_trees
    )
    assert not staged
    assert (
        count_scanned_rows(large.ancestors(list(map(str, range(30)))))
        <= 30 * 2 * keyed_table.ROWS_PER_PAGE
    )


def test_small_subtree_of_wide_root_uses_short_range_scan(spark, large):
    subtree_df = subtree_leaves(
        large, spark.createDataFrame([(0, 2, "1000")], NODES_SCHEMA)
    )
    assert_rows_equal(
        subtree_df, [(0, 2, "1000", list(map(str, range(16_000, 16_016))), 16)]
    )
    assert (
        max(
            count_scanned_rows(subtree_df),
            count_scanned_rows(large.leaves_below(0, 2, "1000")),
        )
        <= 4 * keyed_table.ROWS_PER_PAGE
    )


def test_wide_root_is_scanned_only_when_needed_for_top_k(large):
    def search(k: int) -> tuple[list[str], int]:
        merge = ThresholdMerge(large, build_weights(large), k)
        return merge.partners(["16008"]).select("partners.dst").first()[0], merge.n_read

    nearest_leaves = set(map(str, range(15_998, 16_016))) - {"16008"}
    neighbors, n_read = search(len(nearest_leaves))
    assert set(neighbors) == nearest_leaves and n_read == 3 * 16
    assert search(len(nearest_leaves) + 2) == (
        [*neighbors, "0", "1"],
        3 * 16 + 40_000 + 39_999 + 39_998,
    )


def test_missing_index_raises_and_empty_forest_returns_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        IndexedForest(spark, str(tmp_path))
    empty = index_forest(
        Forest.from_links(spark.createDataFrame([], brute_force.LINKS_SCHEMA)),
        str(tmp_path),
    )
    assert (
        empty.labels.isEmpty()
        and neighbors_of(empty, ["a"]).isEmpty()
        and neighbors_of(empty, []).isEmpty()
    )
