"""Tests for random walk sampling, transition rules and the resulting distribution."""

from __future__ import annotations

import pytest

from kinwalk.functions.draws import draw_position
from kinwalk.operators.forest import Forest
from kinwalk.operators.neighbors import top_k_similar
from kinwalk.operators.scores import similarity_scores
from kinwalk.operators.walk import (
    WalkSettings,
    advance_roots,
    build_forest,
    grow_forest,
)
from kinwalk.operators.walk_index import BOTH_HOPS, FIRST_HOP, WalkIndex
from kinwalk.session import session_settings
from tests import brute_force
from tests.brute_force import GRAPH_SCHEMA, LINKS_SCHEMA
from tests.compare import assert_rows_equal, collect_rows

CHAIN_EDGES = [
    ("a", "x"),
    ("b", "x"),
    ("b", "y"),
    ("c", "y"),
    ("c", "z"),
    ("d", "z"),
    ("e", "w"),
]


def test_draw_position_matches_published_hashes(spark):
    walkers_df = spark.createDataFrame(
        [(0, 1, "a"), (0, 1, "音乐")], "tree int, depth int, node string"
    )
    draws_df = walkers_df.select("node", draw_position(42, "via", str(2**62)))
    assert_rows_equal(
        draws_df, [("a", 1146807923787658491), ("音乐", 862895128776709869)]
    )


def test_seeded_walk_on_chain_graph(spark):
    forest = build_forest(
        spark.createDataFrame(CHAIN_EDGES, GRAPH_SCHEMA),
        WalkSettings(n_trees=2, max_depth=5),
    )
    moves = {
        (0, 1): "ab bb cc dd ee",
        (0, 2): "cb dc",
        (1, 1): "aa bb cc dc ee",
        (1, 2): "ab bc cb",
    }
    assert_rows_equal(
        forest.links,
        [(*level, *move) for level, text in moves.items() for move in text.split()],
    )
    assert_rows_equal(
        similarity_scores(forest).filter("src < dst").select("src", "dst", "score"),
        [("a", "b", 0.4), ("c", "d", 0.4), ("a", "c", 0.32), ("a", "d", 0.32)],
    )


@pytest.mark.parametrize(("repeats", "n_partitions"), [(BOTH_HOPS, 1), (FIRST_HOP, 7)])
def test_walk_matches_brute_force(spark, repeats, n_partitions):
    edges = brute_force.make_skewed_graph(2)
    graph_df = spark.createDataFrame(edges, GRAPH_SCHEMA).repartition(n_partitions)
    # Disable partition coalescing so that vertex IDs are not assigned in name order.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        index = WalkIndex(graph_df, repeats)
    with index:
        forest = grow_forest(index, WalkSettings(20, 6, seed=7))
    assert_rows_equal(
        forest.steps,
        brute_force.walk(edges, 20, 6, 7, distinct_second_hop=repeats == FIRST_HOP),
    )


def test_splitting_histories_across_rows_does_not_change_walk(
    spark, everything_is_large
):
    edges = brute_force.make_skewed_graph(3)
    forest = build_forest(
        spark.createDataFrame(edges, GRAPH_SCHEMA), WalkSettings(20, 4)
    )
    assert_rows_equal(forest.steps, brute_force.walk(edges, 20, 4))


def test_scores_converge_to_closed_form_expectations(spark):
    edges = CHAIN_EDGES + [
        ("two a", "two"),
        ("two b", "two"),
        ("three a", "3"),
        ("three b", "3"),
        ("three c", "3"),
    ]
    n_trees = 10_000
    forest = build_forest(
        spark.createDataFrame(edges, GRAPH_SCHEMA), WalkSettings(n_trees, 2)
    )
    one_step_forest = Forest(forest.links.filter("depth = 1"), n_trees, 1)
    # An isolated pair of nodes sharing a via cannot meet at depth 2; without the exclusion rule it would score 0.56.
    cases = [
        (
            forest,
            {("two a", "two b"): 0.4, ("three a", "three b"): 0.8 / 3 + 0.64 * 5 / 108},
        ),
        (one_step_forest, {("a", "b"): 0.3, ("b", "c"): 0.2, ("a", "c"): 0.1}),
    ]
    for case_forest, expected in cases:
        actual = {
            (src, dst): score
            for src, dst, _, _, score in collect_rows(similarity_scores(case_forest))
        }
        assert {pair: actual[pair] for pair in expected} == pytest.approx(
            expected, abs=4 * 0.4 / n_trees**0.5
        )
        assert ("a", "two a") not in actual


def test_advance_roots_resumes_walk_from_stored_forest(spark):
    edges = brute_force.make_skewed_graph(4)
    steps = brute_force.walk(edges, 3, 4)
    stored_links = [
        link for link in brute_force.steps_to_links(steps) if link[1] <= 3
    ] + [(0, 1, "gone", "gone")]
    forest = Forest.from_links(spark.createDataFrame(stored_links, LINKS_SCHEMA))
    expected = [
        (t, d - 1, child, via, parent)
        for t, d, child, via, parent in steps
        if d == 4 or parent is None
    ]
    advanced_df = advance_roots(
        forest, spark.createDataFrame(edges, GRAPH_SCHEMA), seed=42
    )
    assert_rows_equal(advanced_df, [*expected, (0, 1, "gone", None, None)])


def test_empty_graph_produces_no_neighbors(spark):
    neighbors_df = top_k_similar(
        build_forest(spark.createDataFrame([], GRAPH_SCHEMA)), keep_empty=True
    )
    assert neighbors_df.columns == ["src", "rank", "dst", "score", "weight"]
    assert neighbors_df.isEmpty()


def test_invalid_settings_are_rejected(spark):
    with pytest.raises(ValueError, match="at least 1"):
        WalkSettings(max_depth=0)
    with pytest.raises(ValueError, match="repeats"):
        build_forest(spark.createDataFrame(CHAIN_EDGES, GRAPH_SCHEMA), repeats="never")
