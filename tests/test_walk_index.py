"""Tests that a stored walk index is reusable across jobs and is never shuffled."""

from __future__ import annotations

from collections import Counter

import pytest

from kinwalk.operators import steps
from kinwalk.operators.walk import WalkSettings, grow_forest
from kinwalk.operators.walk_index import FIRST_HOP, StoredWalkIndex, store_walk_index
from kinwalk.session import session_settings
from tests import brute_force
from tests.brute_force import GRAPH_SCHEMA
from tests.compare import assert_rows_equal
from tests.effort import AQE_DISABLED, count_jobs, iter_plan_leaves

EDGES = brute_force.make_skewed_graph(9)


@pytest.fixture(scope="module")
def path(spark, tmp_path_factory):
    index_path = tmp_path_factory.mktemp("graph") / "it's an index"
    store_walk_index(spark.createDataFrame(EDGES, GRAPH_SCHEMA), str(index_path))
    return index_path


def test_new_session_loads_index_without_jobs_and_builds_same_forest(spark, path):
    loaded_indexes = []
    assert (
        count_jobs(
            spark,
            lambda: loaded_indexes.append(
                StoredWalkIndex(spark.newSession(), str(path))
            ),
        )
        == 0
    )
    with loaded_indexes[0] as index:
        forest = grow_forest(index, WalkSettings(5, 4))
    assert_rows_equal(forest.steps, brute_force.walk(EDGES, 5, 4))
    assert_rows_equal(
        grow_forest(index, WalkSettings(2, 1, seed=3)).steps,
        brute_force.walk(EDGES, 2, 1, seed=3),
    )
    assert_rows_equal(forest.degrees, Counter(node for node, _ in EDGES).items())
    assert not spark.catalog.listTables()


def test_bucketed_index_tables_are_not_shuffled_before_joins(spark, path):
    index = StoredWalkIndex(spark, str(path))
    first_step_df = steps.random_step(
        steps.seed_walkers(index.nodes, range(2)), index, 42
    )
    with session_settings(spark, AQE_DISABLED):
        second_step_df = steps.avoiding_step(
            steps.get_next_arrivals(first_step_df),
            index,
            42,
            longest_history=2 * index.n_nodes,
        )
        plan = second_step_df._jdf.queryExecution().executedPlan()
    scan_ancestors = [
        ancestors for scan, ancestors in iter_plan_leaves(plan) if scan.bucketedScan()
    ]
    nearest_ops = [
        next(op for op in ancestors if "Join" in op or "Exchange" in op)
        for ancestors in scan_ancestors
    ]
    assert nearest_ops == ["ShuffledHashJoin"] * (2 + 3)


def test_index_is_reused_for_same_edges_and_rejected_on_mismatch(spark, path, tmp_path):
    files_before = sorted(path.rglob("*"))
    graph_df = spark.createDataFrame(EDGES[::-1], GRAPH_SCHEMA)
    store_walk_index(graph_df, str(path))
    for mismatched_args in (
        (graph_df.union(graph_df.limit(1)), str(path)),
        (graph_df, str(path), FIRST_HOP),
    ):
        with pytest.raises(ValueError, match="indexes other edges"):
            store_walk_index(*mismatched_args)
    assert sorted(path.rglob("*")) == files_before
    with pytest.raises(FileNotFoundError):
        StoredWalkIndex(spark, str(tmp_path))


def test_empty_graph_can_be_stored(spark, tmp_path):
    for _ in range(2):
        index = store_walk_index(spark.createDataFrame([], GRAPH_SCHEMA), str(tmp_path))
    assert grow_forest(index, WalkSettings()).steps.isEmpty()
