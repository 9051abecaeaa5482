"""Tests for incremental updates to the catalogue, score table, neighbor lists and forest."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from kinwalk.operators.forest import Forest
from kinwalk.plans.score_store import ListTable, ScoreTable
from tests import brute_force
from tests.brute_force import EDGES_SCHEMA, GRAPH_SCHEMA, LINKS_SCHEMA
from tests.compare import assert_rows_equal

UPDATES_SCHEMA = "update_id bigint, line string, changed_at timestamp"
OLD_EDGES = brute_force.make_skewed_graph(8, n_vias=30, n_edges=90)
OLD_STEPS = brute_force.walk(OLD_EDGES, 4, 3, seed=1)
OLD_LINKS = brute_force.steps_to_links(OLD_STEPS)


def day(day_of_month: int) -> datetime:
    return datetime(2025, 3, day_of_month, tzinfo=UTC)


def build_old_forest(spark) -> Forest:
    return Forest.from_links(spark.createDataFrame(OLD_LINKS, LINKS_SCHEMA))


def test_add_trees_deduplicates_overlapping_batches(spark, tmp_path):
    forest = build_old_forest(spark).traced()
    batches = [([2, 3], True), ([2, 3], False), ([0, 1, 2], True), ([1], False)]
    for trees, has_new_trees in batches:
        assert (
            ScoreTable(spark, str(tmp_path), max_depth=3).add_trees(forest, trees)
            == has_new_trees
        )
    scores = brute_force.scores(OLD_LINKS)
    expected = [
        (src, dst, float(score))
        for src in scores
        for dst, score in scores[src].items()
        if src < dst
    ]
    assert_rows_equal(
        ScoreTable(spark, str(tmp_path), max_depth=3)
        .read()
        .select("src", "dst", "score"),
        expected,
    )


def test_withdraw_does_not_restore_previously_withdrawn_albums(spark, tmp_path):
    forest = build_old_forest(spark)
    table = ListTable(spark, str(tmp_path), k=3)
    table.fill(forest)
    for batch_id, albums in enumerate((["", "unknown"], ["End", "7"])):
        table.withdraw(
            batch_id,
            forest,
            spark.createDataFrame([(album,) for album in albums], "node string"),
        )
    scores = brute_force.scores(OLD_LINKS)
    remaining = set(scores) - {"", "End", "7"}
    before = brute_force.top_k(scores, 3)
    after = brute_force.top_k(scores, 3, remaining)
    expected = [
        (src, [dst for dst, _ in after[src]], before[src] != after[src])
        for src in remaining
    ]
    assert_rows_equal(
        table.read().selectExpr("src", "neighbors", "revision > 0"), expected
    )


def test_second_tree_batch_does_not_rewrite_first(spark, tmp_path):
    forest = build_old_forest(spark).traced()
    table = ScoreTable(spark, str(tmp_path), max_depth=3)
    for tree in (0, 1):
        table.add_trees(forest, [tree])
    n_pairs = table.read().selectExpr("sum(trees_met)").first()[0]
    assert spark.read.parquet(f"{tmp_path}/data/*").count() == n_pairs > 0
