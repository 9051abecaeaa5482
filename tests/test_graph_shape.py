"""Tests for graph structure and change metrics, on examples small enough to verify by hand."""

from __future__ import annotations
from kinwalk.operators.connectivity import k_core
from kinwalk.operators.diffusion import propagate_categories
from kinwalk.operators.graph import compute_degrees_by_side
from tests.brute_force import EDGES_SCHEMA, LINKS_SCHEMA
from tests.compare import assert_rows_equal


def edges(spark, pairs: str):
    """Build an edge DataFrame from space-separated letter pairs: album, then tag."""
    return spark.createDataFrame([tuple(pair) for pair in pairs.split()], EDGES_SCHEMA)


def test_degrees_count_duplicates_and_are_computed_per_side(spark):
    edges_df = edges(spark, "ax ax aa bx").union(
        spark.createDataFrame([(None, "x"), ("a", None)], EDGES_SCHEMA)
    )
    expected = [
        ("album", "a", 3, 2),
        ("album", "b", 1, 1),
        ("tag", "x", 3, 2),
        ("tag", "a", 1, 1),
    ]
    assert_rows_equal(compute_degrees_by_side(edges_df), expected)


def test_k_core_prunes_until_all_vertices_meet_min_degree(spark):
    # Removals cascade: dropping w takes d below min_degree, then z, then c.
    result_df = k_core(edges(spark, "ax ay bx by cy cz dz dw"), min_degree=2)
    assert_rows_equal(
        result_df,
        [("album", "a", 2), ("album", "b", 2), ("tag", "x", 2), ("tag", "y", 2)],
    )


def test_category_propagates_one_album_per_step(spark):
    labels = spark.createDataFrame(
        [("a", "talk"), ("b", None)], "album string, category string"
    )
    result_df = propagate_categories(
        edges(spark, "ax bx by cy cz dz"), labels, n_steps=2
    )
    # Step 1: x = 1/2 and b = 1/4. Step 2: x = 5/8 and y = 1/8.
    assert_rows_equal(
        result_df, [("b", "talk", 3 / 8), ("c", "talk", 1 / 16), ("d", None, 0.0)]
    )
