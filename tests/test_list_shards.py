"""Tests for walks over sharded via adjacency lists when the graph is too large to broadcast."""

from __future__ import annotations

import pytest

from kinwalk.operators import skew, steps, walk_index
from kinwalk.operators.walk import WalkSettings, grow_forest, take_step
from kinwalk.operators.walk_index import BOTH_HOPS, FIRST_HOP, WalkIndex
from kinwalk.session import session_settings
from kinwalk.sources.scratch import stage
from tests import brute_force
from tests.brute_force import GRAPH_SCHEMA
from tests.compare import assert_rows_equal
from tests.effort import AQE_DISABLED, iter_plan_leaves

EDGES = (
    brute_force.make_skewed_graph(11)
    + [(node, "hub") for node in brute_force.ids(40)] * 2
)


@pytest.fixture(autouse=True)
def nothing_is_broadcast(monkeypatch):
    monkeypatch.setattr(walk_index, "BROADCAST_BYTES", 0)


def test_step_shuffles_walkers_twice(spark):
    with WalkIndex(spark.createDataFrame(EDGES, GRAPH_SCHEMA)) as index:
        first_step_df = stage(
            take_step(steps.seed_walkers(index.nodes, range(2)), index, 42, 1)
        )
        with session_settings(spark, AQE_DISABLED):
            plan = (
                take_step(steps.get_next_arrivals(first_step_df), index, 42, 2)
                ._jdf.queryExecution()
                .executedPlan()
            )
    assert (
        max(plan_path.count("Exchange") for _, plan_path in iter_plan_leaves(plan)) == 2
    )


@pytest.mark.parametrize("repeats", [BOTH_HOPS, FIRST_HOP])
def test_walk_is_unchanged_when_hub_spans_shards_and_batches(
    spark, monkeypatch, repeats
):
    monkeypatch.setattr(skew, "LEAST_SHARE", 2)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        with WalkIndex(spark.createDataFrame(EDGES, GRAPH_SCHEMA), repeats) as index:
            hub_edges_df = index.edges.filter("via = 'hub'").selectExpr(
                "0 AS tree", "*", "via_total AS via_degree"
            )
            assert (
                index.by_shard(hub_edges_df)
                .filter("tree = 0")
                .select("shard")
                .distinct()
                .count()
                == 3
            )
            forest = grow_forest(index, WalkSettings(6, 4))
    assert_rows_equal(
        forest.steps,
        brute_force.walk(EDGES, 6, 4, distinct_second_hop=repeats == FIRST_HOP),
    )


def test_oversized_adjacency_list_falls_back_to_paging(spark, monkeypatch):
    monkeypatch.setattr(walk_index, "LONGEST_LIST", 79)
    monkeypatch.setattr(walk_index, "BLOCKS_PER_PAGE", 1)
    with WalkIndex(spark.createDataFrame(EDGES, GRAPH_SCHEMA)) as index:
        assert index.shards is None
        monkeypatch.setattr(skew, "GROUP_LIMIT", 4)
        forest = grow_forest(index, WalkSettings(6, 3))
    assert_rows_equal(forest.steps, brute_force.walk(EDGES, 6, 3))
