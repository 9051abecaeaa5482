"""Tests that meeting statistics for top-k pairs come from the ranking, without rereading paths."""

from __future__ import annotations

import pytest

from kinwalk.operators import evaluation, root_groups
from kinwalk.operators.forest import Forest
from tests import brute_force
from tests.brute_force import LINKS_SCHEMA
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def forest(spark) -> Forest:
    links = brute_force.steps_to_links(
        brute_force.walk(brute_force.make_skewed_graph(15), 4, 3)
    )
    return Forest(spark.createDataFrame(links, LINKS_SCHEMA), 4, 3).traced()


def assert_same_result_without_paths(monkeypatch, compute_result) -> None:
    with monkeypatch.context() as wide_roots_patch:
        wide_roots_patch.setattr(root_groups, "WIDEST_ROOT", 1)
        path_based_rows = collect_rows(compute_result())
    monkeypatch.delattr(evaluation, "meetings_of_pairs")
    assert path_based_rows
    assert_rows_equal(compute_result(), path_based_rows)


def test_standard_errors_do_not_reread_paths(forest, monkeypatch):
    assert_same_result_without_paths(
        monkeypatch, lambda: evaluation.score_standard_errors(forest, 3)
    )


def test_explanations_do_not_reread_paths(spark, forest, monkeypatch):
    album_tags_df = spark.createDataFrame(
        brute_force.make_skewed_graph(15), "album string, tag string"
    ).distinct()
    assert_same_result_without_paths(
        monkeypatch, lambda: evaluation.explain_neighbors(forest, album_tags_df, 3)
    )
