"""Tests for reading subsets of a large forest without computing all of its paths."""

from __future__ import annotations

from kinwalk.operators import forest as forests
from kinwalk.operators.forest import Forest
from kinwalk.operators.walk import get_root_visits
from tests import brute_force
from tests.brute_force import LINKS_SCHEMA
from tests.compare import assert_rows_equal, collect_rows

WALK_LINKS = [
    *brute_force.steps_to_links(
        brute_force.walk(brute_force.make_skewed_graph(14), 3, 3)
    ),
    (0, 2, "stray", "far"),
]


def test_filtering_keeps_only_ancestor_links_of_selected_leaves(spark, monkeypatch):
    forest = Forest(spark.createDataFrame(WALK_LINKS, LINKS_SCHEMA), 3, 3)
    selected_df = spark.createDataFrame([(WALK_LINKS[0][2],)], "node string")
    expected = forest.only(selected_df).paths.collect()
    monkeypatch.setattr(forests, "DOUBLING_BYTES", -1)
    filtered_forest = forest.only(selected_df)
    assert sorted(filtered_forest.paths.collect()) == sorted(expected)
    assert filtered_forest.links.count() == sum(len(row.path) for row in expected) > 0


def test_root_visits_do_not_compute_a_path_per_link(spark, monkeypatch):
    forest = Forest(spark.createDataFrame(WALK_LINKS, LINKS_SCHEMA), 3, 3)
    expected = collect_rows(get_root_visits(forest))
    monkeypatch.setattr(forests, "DOUBLING_BYTES", -1)
    monkeypatch.delattr(Forest, "climb")
    assert_rows_equal(get_root_visits(forest), expected)
