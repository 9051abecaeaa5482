"""Tests for sorting a large graph directly into shards."""

from __future__ import annotations

import pytest

from kinwalk.operators import parcel_walk, skew, steps, walk_index
from kinwalk.operators.walk import WalkSettings, grow_forest
from kinwalk.operators.walk_index import BOTH_HOPS, FIRST_HOP, WalkIndex
from kinwalk.session import session_settings
from kinwalk.sources.tables import checksum
from tests import brute_force
from tests.brute_force import GRAPH_SCHEMA
from tests.compare import assert_rows_equal
from tests.effort import AQE_DISABLED, iter_plan_leaves

EDGES = brute_force.make_skewed_graph(21) + [("音乐", "hub"), ("", "hub"), ("", "")] * 2


@pytest.fixture(autouse=True)
def graph_is_large(monkeypatch):
    monkeypatch.setattr(walk_index, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(walk_index, "LARGE_INPUT_BYTES", -1)
    monkeypatch.setattr(skew, "LEAST_SHARE", 2)


@pytest.mark.parametrize(
    ("repeats", "fit_in_parcels"), [(FIRST_HOP, True), (BOTH_HOPS, False)]
)
def test_batched_and_row_based_walks_match_brute_force(
    spark, monkeypatch, repeats, fit_in_parcels
):
    monkeypatch.setattr(parcel_walk, "ARRAYS_AT_ONCE", int(fit_in_parcels))
    graph_df = spark.createDataFrame(EDGES, GRAPH_SCHEMA)
    with WalkIndex(graph_df, repeats) as index:
        forest = grow_forest(index, WalkSettings(8, 2))
    assert_rows_equal(
        forest.steps,
        brute_force.walk(EDGES, 8, 2, distinct_second_hop=repeats == FIRST_HOP),
    )
    assert index.checksum == checksum(graph_df)


def test_sharding_is_skipped_for_oversized_adjacency_list(spark, monkeypatch, staged):
    monkeypatch.setattr(walk_index, "LONGEST_LIST", 10)
    with WalkIndex(spark.createDataFrame(EDGES, GRAPH_SCHEMA)) as index:
        assert index.shards is None
    assert not [table for table in staged if "parcel" in table.rows.columns]


def test_step_does_not_shuffle_shards(spark, monkeypatch):
    monkeypatch.setattr(
        parcel_walk.BatchedWalk, "stored", staticmethod(lambda arrivals_df: arrivals_df)
    )
    with WalkIndex(
        spark.createDataFrame(EDGES, GRAPH_SCHEMA)
    ) as index, session_settings(spark, AQE_DISABLED):
        batched_walk = parcel_walk.BatchedWalk(index, 42)
        arrivals_df = batched_walk.step(
            batched_walk.pack(steps.seed_walkers(index.nodes, range(2))), 1
        )
        plan = arrivals_df._jdf.queryExecution().executedPlan()
    plan_paths = [
        path
        for scan, path in iter_plan_leaves(plan)
        if "entries" in scan.schema().toDDL()
    ]
    assert [
        next(name for name in path if "Arrow" in name or "Exchange" in name)
        for path in plan_paths
    ] == ["MapInArrow"] * 2
