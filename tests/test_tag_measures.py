"""Tests comparing exact tag and tag-set metrics with brute-force results on skewed graphs."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from kinwalk.functions import local_components
from kinwalk.operators import connectivity
from kinwalk.operators.graph import top_by_degree
from kinwalk.session import session_settings
from tests.brute_force import EDGES_SCHEMA, GRAPH_SCHEMA
from tests.compare import assert_rows_equal


def build_transition_matrix(edges: list[tuple]) -> tuple[list[str], np.ndarray]:
    nodes, vias = (sorted({edge[side] for edge in edges}) for side in (0, 1))
    counts = np.zeros((len(nodes), len(vias)))
    for node, via in edges:
        counts[nodes.index(node), vias.index(via)] += 1
    return (
        nodes,
        (counts / counts.sum(axis=1, keepdims=True)) @ (counts / counts.sum(axis=0)).T,
    )


def test_connected_components_merge_long_chains_across_small_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(local_components, "BATCH_BYTES", 1)
    edges = [
        (f"{chain}{i:03}", f"{chain}{i + offset:03}")
        for chain in "xy"
        for i in range(40)
        for offset in (0, 1)
    ]
    random.Random(11).shuffle(edges)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        components_df = connectivity.graph_components(
            spark.createDataFrame([*edges, ("", "")], EDGES_SCHEMA)
        )
    summary_df = components_df.groupBy("component", "n_albums", "n_tags").count()
    assert_rows_equal(
        summary_df, [("x000", 40, 41, 81), ("y000", 40, 41, 81), ("", 1, 1, 2)]
    )
