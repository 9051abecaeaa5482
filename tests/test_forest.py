"""Tests for hierarchy queries, scores and text output on a forest small enough to verify by hand."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from kinwalk.functions.weights import Scoring
from kinwalk.operators import forest as hierarchy
from kinwalk.operators.matrix import popular_similarity_matrix
from kinwalk.operators.neighbors import neighbor_lists
from kinwalk.operators.scores import first_meetings, score_pairs, similarity_scores
from kinwalk.sources import text
from kinwalk.sources.scratch import stage
from tests import brute_force
from tests.brute_force import LINKS_SCHEMA
from tests.compare import assert_rows_equal, collect_rows
from tests.effort import iter_plan_leaves

# Maps (tree, depth) to its moves, each written as two characters: child, then parent.
TRANSITIONS = {
    (0, 1): "12 22 33 44 55 66",
    (0, 2): "25 35 41",
    (0, 3): "56 16",
    (1, 1): "13 22 33 45 55 66",
    (1, 2): "24 34",
}


@pytest.fixture(scope="module")
def forest(spark):
    links = [
        (*level, *move)
        for level, moves in TRANSITIONS.items()
        for move in moves.split()
    ]
    return hierarchy.Forest.from_links(spark.createDataFrame(links, LINKS_SCHEMA))


@pytest.fixture(scope="module")
def first_leaf(spark):
    return spark.createDataFrame([("1",)], "node string")


def test_forest_sizes(forest):
    assert_rows_equal(
        hierarchy.forest_sizes(forest.links),
        [(0, 14, 6, 3, 11, 3), (1, 11, 6, 3, 8, 2)],
    )


def test_walkers_at_same_vertex_merge_into_one_node(forest):
    merged = hierarchy.merge_walkers(forest.links).filter("tree = 1").drop("tree")
    first_level = [
        (1, "2", ["2"], "4"),
        (1, "3", ["1", "3"], "4"),
        (1, "5", ["4", "5"], None),
        (1, "6", ["6"], None),
    ]
    assert_rows_equal(merged, [*first_level, (2, "4", ["2", "3"], None)])


def test_level_profile_counts_pairs_at_first_meeting_depth(forest):
    first_tree = [(0, 1, 5, 2, 6, 2, 1), (0, 2, 2, 0, 4, 3, 2), (0, 3, 1, 1, 4, 4, 3)]
    assert_rows_equal(
        hierarchy.compute_level_profile(forest),
        [*first_tree, (1, 1, 4, 2, 6, 2, 2), (1, 2, 1, 1, 3, 3, 2)],
    )


def test_ancestors_of_one_leaf(forest, first_leaf):
    path = (
        hierarchy.ancestor_paths(forest, first_leaf)
        .filter("tree = 0")
        .drop("tree", "leaf")
    )
    assert_rows_equal(
        path, [(1, "2", "1", False), (2, "5", "2", False), (3, "6", "5", True)]
    )


def test_pointer_doubling_resolves_depth_twenty_paths_in_five_joins(
    spark, forest, everything_is_large
):
    links = brute_force.steps_to_links(
        brute_force.walk([(str(node), "tag") for node in range(150)], 2, 20)
    )
    assert max(depth for _, depth, _, _ in links) == 20
    paths_df = hierarchy.Forest(
        stage(spark.createDataFrame(links, LINKS_SCHEMA)), 2, 20
    ).climb()
    assert_rows_equal(
        paths_df,
        [(*start, 0, path[1:]) for start, path in brute_force.paths(links).items()],
    )
    plan_leaves = iter_plan_leaves(paths_df._jdf.queryExecution().optimizedPlan())
    assert max(plan_path.count("Join") for _, plan_path in plan_leaves) == 5
    test_history_counts_a_vertex_once_per_depth(forest)


def test_subtree_leaves_exclude_intermediate_nodes(spark, forest):
    root = spark.createDataFrame([(0, 3, "6")], "tree int, depth int, node string")
    assert_rows_equal(
        hierarchy.subtree_leaves(forest, root), [(0, 3, "6", ["1", "2", "3", "4"], 4)]
    )


def test_history_counts_a_vertex_once_per_depth(forest):
    history = (
        hierarchy.visited_sets(forest)
        .filter("tree = 0 AND depth = 3")
        .select("seen", "n")
    )
    assert_rows_equal(
        history, [("1", 2), ("2", 2), ("3", 2), ("4", 2), ("5", 1), ("6", 1)]
    )


def test_same_vertex_at_different_depths_is_not_a_meeting(forest, first_leaf):
    meetings_df = first_meetings(forest, first_leaf).select("tree", "dst", "depth")
    assert_rows_equal(
        meetings_df, [(0, "2", 1), (0, "3", 2), (0, "4", 3), (1, "2", 2), (1, "3", 1)]
    )


def test_first_meeting_scores_are_symmetric(forest):
    raw_scores = {
        "12": 1.44,
        "13": 1.44,
        "23": 1.28,
        "45": 0.8,
        "14": 0.512,
        "24": 0.512,
        "34": 0.512,
    }
    expected = [
        (*endpoints, score, score / 2)
        for pair, score in raw_scores.items()
        for endpoints in (pair, pair[::-1])
    ]
    assert_rows_equal(similarity_scores(forest).drop("weight"), expected)


def test_cumulative_scores_include_the_leaf_itself(forest, first_leaf):
    result_df = similarity_scores(forest, Scoring(meeting="all"), first_leaf).select(
        "dst", "raw"
    )
    assert_rows_equal(
        result_df, [("1", 3.392), ("2", 2.592), ("3", 2.592), ("4", 0.512)]
    )


def test_score_pairs_returns_null_for_unknown_nodes_and_zero_for_no_meeting(
    spark, forest
):
    expected = [
        ("1", "2", 0.72, 2),
        ("1", "6", 0.0, 0),
        ("1", "1", 0.0, 0),
        ("1", "x", None, None),
    ]
    expected += [(None, "1", None, None), ("1", "2", 0.72, 2)]
    pairs = spark.createDataFrame(
        [row[:2] for row in expected], "src string, dst string"
    )
    assert_rows_equal(score_pairs(forest, pairs), expected)


@pytest.mark.parametrize(
    ("style", "lines"),
    [
        ("csv", ["1,2,3", "2,1,3", "3,1,2", "4,5,1", "5,4", "6"]),
        ("csv_trailing", ["1,2,3", "2,1,3", "3,1,2", "4,5,1", "5,4", "6,"]),
        (
            "list",
            [
                "List(1, 2, 3)",
                "List(2, 1, 3)",
                "List(3, 1, 2)",
                "List(4, 5, 1)",
                "List(5, 4)",
                "List(6)",
            ],
        ),
    ],
)
def test_list_styles(spark, forest, tmp_path, style, lines):
    text.write_neighbor_lists(neighbor_lists(forest, 2), str(tmp_path / "lists"), style)
    assert_rows_equal(
        text.read_lines(spark, str(tmp_path / "lists")), [(line,) for line in lines]
    )


def test_matrix_is_dense_in_popularity_order_and_never_overwritten(
    spark, forest, tmp_path
):
    popular = spark.createDataFrame(
        [(1, "2"), (2, "6"), (3, "1")], "rank int, node string"
    )
    matrix = popular_similarity_matrix(forest, popular)
    output_dir = str(tmp_path / "matrix")
    text.write_similarity_matrix(matrix, output_dir)
    lines = ["1,2,0.72,6,0.0,1,0.0", "2,2,0.0,6,0.0,1,0.72", "6,2,0.0,6,0.0,1,0.0"]
    assert_rows_equal(text.read_lines(spark, output_dir), [(line,) for line in lines])
    assert_rows_equal(
        text.read_similarity_matrix(spark, output_dir), collect_rows(matrix)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        text.write_similarity_matrix(matrix, output_dir)


def test_leading_bom_character_is_preserved_on_any_line(spark, tmp_path):
    lines = [("\ufeffa,x",), ("\ufeffb,x",), ("c,x",), ("\ufeff",)]
    text.write_lines(
        spark.createDataFrame(lines, "line string"), str(tmp_path / "lines")
    )
    assert_rows_equal(text.read_lines(spark, str(tmp_path / "lines")), lines)


def test_rejects_ids_containing_delimiters(spark, tmp_path):
    with pytest.raises(SparkRuntimeException, match="comma or a line break"):
        lists = spark.createDataFrame(
            [("a", ["rock, pop"])], "src string, neighbors array<string>"
        )
        text.write_neighbor_lists(lists, str(tmp_path / "lists"))
    with pytest.raises(SparkRuntimeException, match="comma or a line break"):
        matrix = spark.createDataFrame(
            [("two\nlines", "a", 1, 0.0)],
            "src string, dst string, cell int, score double",
        )
        text.write_similarity_matrix(matrix, str(tmp_path / "matrix"))
