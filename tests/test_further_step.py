"""Tests for advancing a stored forest's roots by one step in batches, regardless of root depth."""

from __future__ import annotations

from kinwalk.operators import steps, walk_index
from kinwalk.operators.forest import Forest
from kinwalk.operators.walk import advance_roots
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows


def test_batched_advance_roots_matches_row_based_result(spark, monkeypatch):
    edges = brute_force.make_skewed_graph(24)
    links = brute_force.steps_to_links(brute_force.walk(edges, 4, 3))
    forest = Forest(spark.createDataFrame(links, brute_force.LINKS_SCHEMA), 4, 3)
    graph = spark.createDataFrame(
        [edge for edge in edges if edge[0] != links[-1][3]], brute_force.GRAPH_SCHEMA
    )
    row_based_result = collect_rows(advance_roots(forest, graph, 7))
    assert len({depth for _, depth, *_ in row_based_result}) > 1
    monkeypatch.setattr(walk_index, "BROADCAST_BYTES", 0)
    monkeypatch.delattr(steps, "sharded_step")
    assert_rows_equal(advance_roots(forest, graph, 7), row_based_result)
