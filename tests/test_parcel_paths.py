"""Tests for batched path computation and root replication on large forests."""

from __future__ import annotations

import pytest

from kinwalk.functions.weights import EVERY_MEETING, Scoring
from kinwalk.operators import root_groups, skew
from kinwalk.operators.forest import Forest
from kinwalk.operators.neighbors import top_k_similar
from tests import brute_force
from tests.brute_force import LINKS_SCHEMA
from tests.compare import assert_rows_equal, collect_rows

# Covers a depth that no walker reaches and an orphan link that is unreachable from any leaf.
WALK_LINKS = [
    *brute_force.steps_to_links(
        brute_force.walk(brute_force.make_skewed_graph(13), 4, 3)
    ),
    (0, 2, "stray", ""),
]


def build_forest(spark) -> Forest:
    return Forest(spark.createDataFrame(WALK_LINKS, LINKS_SCHEMA), 4, 4)


def test_top_down_paths_are_computed_without_joins(spark, monkeypatch):
    expected = collect_rows(build_forest(spark).paths)
    monkeypatch.setattr(skew, "GROUP_LIMIT", len(expected) - 1)
    monkeypatch.delattr(Forest, "climb")
    assert_rows_equal(build_forest(spark).paths, expected)


@pytest.mark.parametrize("scoring", [Scoring(), Scoring(meeting=EVERY_MEETING)])
def test_batched_root_replication_preserves_top_k_results(spark, monkeypatch, scoring):
    forest = build_forest(spark).traced()
    sources_df, targets_df = (
        forest.leaves.filter(f"pmod(hash(node), {n}) > 0") for n in (3, 4)
    )
    expected = collect_rows(
        top_k_similar(forest, 5, scoring, sources_df, targets_df, keep_empty=True)
    )
    monkeypatch.setattr(skew, "GROUP_LIMIT", 4)
    monkeypatch.setattr(root_groups, "MEETINGS_PER_BUCKET", 100)
    monkeypatch.delattr(root_groups.RootGroups, "_packed")
    assert_rows_equal(
        top_k_similar(forest, 5, scoring, sources_df, targets_df, keep_empty=True),
        expected,
    )
