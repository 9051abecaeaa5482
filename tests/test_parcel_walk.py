"""Tests for large-graph walks that shuffle walkers in serialized batches instead of individual rows."""

from __future__ import annotations

import pytest

from kinwalk.operators import parcel_walk, skew, steps, walk_index
from kinwalk.operators.forest import Forest
from kinwalk.operators.walk import (
    WalkSettings,
    visits_to_arrivals,
    walk_tracked_leaves,
    grow_forest,
    get_root_visits,
    union_levels,
    walk_levels,
)
from kinwalk.operators.walk_index import FIRST_HOP, WalkIndex
from tests import brute_force
from tests.brute_force import GRAPH_SCHEMA, LINKS_SCHEMA
from tests.compare import assert_rows_equal, collect_rows

EDGES = brute_force.make_skewed_graph(12) + [("音乐", "hub"), ("", "hub"), ("", "")] * 2


def test_batched_walk_does_not_stage_walkers_as_rows(spark, monkeypatch, staged):
    monkeypatch.setattr(walk_index, "BROADCAST_BYTES", 0)
    with WalkIndex(spark.createDataFrame(EDGES, GRAPH_SCHEMA), FIRST_HOP) as index:
        forest = grow_forest(index, WalkSettings(20, 4))
    assert_rows_equal(
        forest.steps, brute_force.walk(EDGES, 20, 4, distinct_second_hop=True)
    )
    assert not [table for table in staged if "history" in table.rows.columns]


def test_falls_back_to_rows_when_histories_exceed_task_limit(
    spark, monkeypatch, staged
):
    monkeypatch.setattr(walk_index, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(parcel_walk, "ARRAYS_AT_ONCE", 1)
    with WalkIndex(spark.createDataFrame(EDGES, GRAPH_SCHEMA)) as index:
        monkeypatch.setattr(skew, "GROUP_LIMIT", 4 * index.n_nodes)
        forest = grow_forest(index, WalkSettings(30, 4))
    assert_rows_equal(forest.steps, brute_force.walk(EDGES, 30, 4))
    assert {"parcel", "history"} <= {
        column for table in staged for column in table.rows.columns
    }


def test_batched_and_row_based_walks_stop_at_the_same_nodes(spark, monkeypatch):
    def run_walk() -> list[tuple]:
        with WalkIndex(spark.createDataFrame(EDGES, GRAPH_SCHEMA)) as index:
            walkers_df = steps.seed_walkers(index.nodes, range(4))
            stop_nodes_df = walkers_df.filter(
                "tree = 3 OR pmod(hash(node, tree), 3) = 0"
            ).select("tree", "depth", "node_id")
            return collect_rows(
                union_levels(
                    walk_levels(walkers_df, index, 42, range(1, 4), stop_nodes_df)
                )
            )

    row_based_steps = run_walk()
    monkeypatch.setattr(walk_index, "BROADCAST_BYTES", 0)
    assert sorted(run_walk(), key=repr) == sorted(row_based_steps, key=repr)
    assert {tree for tree, depth, *_ in row_based_steps if depth > 1} == {0, 1, 2}


def test_resumed_walk_uses_batches(spark, monkeypatch, staged):
    monkeypatch.setattr(walk_index, "BROADCAST_BYTES", 0)
    expected = brute_force.walk(EDGES, 5, 3)
    links_df = spark.createDataFrame(
        brute_force.steps_to_links(expected), LINKS_SCHEMA
    ).filter("depth <= 2")
    with WalkIndex(spark.createDataFrame(EDGES, GRAPH_SCHEMA)) as index:
        walkers_df = visits_to_arrivals(
            get_root_visits(Forest(links_df, 5, 2)).filter("depth = 2"), index
        )
        assert_rows_equal(
            union_levels(walk_levels(walkers_df, index, 42, range(3, 4))),
            [step for step in expected if step[1] == 3],
        )
    assert not [table for table in staged if "history" in table.rows.columns]


@pytest.mark.parametrize("fit_in_parcels", [True, False])
def test_records_steps_only_for_tracked_walkers(
    spark, monkeypatch, staged, fit_in_parcels
):
    monkeypatch.setattr(walk_index, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(parcel_walk, "ARRAYS_AT_ONCE", int(fit_in_parcels))
    tracked_df = spark.createDataFrame([("",), ("音乐",)], "node string")
    with WalkIndex(spark.createDataFrame(EDGES, GRAPH_SCHEMA)) as index:
        forest = walk_tracked_leaves(index.nodes, tracked_df, index, 42, range(2, 6), 3)
    n_recorded = sum(table.count for table in staged if "child" in table.rows.columns)
    paths = brute_force.paths(brute_force.steps_to_links(brute_force.walk(EDGES, 6, 3)))
    expected = [
        (tree, leaf, paths[tree, leaf][1:])
        for tree in range(2, 6)
        for leaf in ("", "音乐")
    ]
    assert_rows_equal(forest.paths, expected)
    assert (n_recorded <= 3 * len(expected)) == fit_in_parcels
