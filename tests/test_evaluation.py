"""Tests that compare neighbor list quality metrics with brute force on a small forest."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product
from statistics import stdev

import pytest

from kinwalk.operators import evaluation, root_groups, scores
from kinwalk.operators.forest import Forest
from kinwalk.operators.serving import suggest_tags
from kinwalk.sources.scratch import stage
from tests import brute_force
from tests.compare import assert_rows_equal

LINKS = brute_force.make_skewed_links(3, n_leaves=30, max_depth=3)
SCORES = brute_force.scores(LINKS)
ALBUM_TAGS = sorted(set(brute_force.make_skewed_graph(3, n_nodes=25)))
TOP_K_ROWS = brute_force.to_ranked_rows(brute_force.top_k(SCORES, 3))


@pytest.fixture(scope="module")
def forest(spark):
    return Forest.from_links(
        stage(spark.createDataFrame(LINKS, brute_force.LINKS_SCHEMA))
    ).traced()


def subforest_scores(trees, max_depth: int = 3) -> dict:
    return brute_force.scores(
        [link for link in LINKS if link[0] in trees and link[1] <= max_depth]
    )


def top_k_pairs(all_scores: dict) -> set[tuple[str, str]]:
    return {
        (src, dst)
        for src, _, dst, _ in brute_force.to_ranked_rows(
            brute_force.top_k(all_scores, 3)
        )
    }


def get_album_tags(album: str) -> set[str]:
    return {tag for tagged_album, tag in ALBUM_TAGS if tagged_album == album}


def test_explanations_and_standard_errors_match_per_tree_scores(spark, forest):
    scores_by_tree = [subforest_scores({tree}) for tree in range(4)]
    expected_evidence = []
    expected_errors = []
    for src, rank, dst, score in TOP_K_ROWS:
        contributions = [float(tree_scores[src][dst]) for tree_scores in scores_by_tree]
        min_depth = [0.8, 0.64, 0.512].index(max(contributions)) + 1
        expected_evidence.append(
            (
                src,
                rank,
                dst,
                sum(map(bool, contributions)),
                min_depth,
                sorted(get_album_tags(src) & get_album_tags(dst)),
            )
        )
        expected_errors.append((src, rank, dst, score, stdev(contributions) / 2))
    assert_rows_equal(
        evaluation.explain_neighbors(
            forest, spark.createDataFrame(ALBUM_TAGS, brute_force.EDGES_SCHEMA), 3
        ),
        expected_evidence,
    )
    assert_rows_equal(evaluation.score_standard_errors(forest, 3), expected_errors)


def test_stability_compares_even_and_odd_trees(forest):
    halves = (
        top_k_pairs(subforest_scores({0, 2})),
        top_k_pairs(subforest_scores({1, 3})),
    )
    expected = []
    for src in SCORES:
        even, odd = ({pair for pair in half if pair[0] == src} for half in halves)
        jaccard = len(even & odd) / len(even | odd) if even | odd else None
        expected.append((src, len(even), len(odd), len(even & odd), jaccard))
    assert_rows_equal(evaluation.compute_list_stability(forest, 3), expected)


def test_decay_sweep_returns_one_ranking_per_decay(forest):
    lists = {
        percent: brute_force.top_k(brute_force.scores(LINKS, f"0.{percent}"), 3)
        for percent in (25, 90)
    }
    expected = [
        (percent, *row)
        for percent in lists
        for row in brute_force.to_ranked_rows(lists[percent])
    ]
    assert_rows_equal(evaluation.run_decay_sweep(forest, list(lists), 3), expected)


@pytest.mark.parametrize("widest_root", [root_groups.WIDEST_ROOT, 12])
def test_budget_sweep_is_independent_of_pair_counting_strategy(
    forest, monkeypatch, widest_root
):
    # Pairs under wide roots are counted by inclusion-exclusion for two trees and by enumeration for three.
    monkeypatch.setattr(root_groups, "WIDEST_ROOT", widest_root)
    monkeypatch.setattr(scores, "MOST_TREES_TO_COMBINE", 2)
    expected = []
    for n_trees in (2, 3):
        budget_scores = subforest_scores(range(n_trees), max_depth=2)
        recall = len(top_k_pairs(budget_scores) & top_k_pairs(SCORES)) / len(TOP_K_ROWS)
        expected.append(
            (
                n_trees,
                2,
                sum(map(len, budget_scores.values())),
                sum(map(bool, budget_scores.values())),
                recall,
            )
        )
    assert_rows_equal(evaluation.run_budget_sweep(forest, (2, 3), (2,), k=3), expected)


def test_judgments_are_aggregated_before_computing_precision_recall(spark):
    links = [(0, 1, *move) for move in ("aa", "ba", "cc", "dd")] + [
        (0, 2, *move) for move in ("ax", "cx")
    ]
    valid_rows = [
        ("b", "a", True),
        ("a", "c", True),
        ("c", "a", False),
        ("b", "c", True),
        ("a", "d", True),
    ]
    ignored_rows = [
        ("a", "a", True),
        ("a", "no leaf", True),
        (None, "a", True),
        ("c", "d", None),
    ]
    judgments = spark.createDataFrame(
        valid_rows + ignored_rows, "album_a string, album_b string, is_similar boolean"
    )
    forest = Forest(spark.createDataFrame(links, brute_force.LINKS_SCHEMA), 1, 2)
    result_df = evaluation.compute_precision_recall(forest, judgments, (1, 2))
    assert_rows_equal(result_df, [(1, 2, 1, 1 / 2, 1 / 3), (2, 3, 2, 2 / 3, 2 / 3)])


def test_exposure_inverts_neighbor_lists(spark):
    lists = spark.createDataFrame(
        [("a", 1, "b"), ("a", 2, "c"), ("b", 1, "a")],
        "src string, rank int, dst string",
    )
    result_df = evaluation.compute_neighbor_exposure(
        lists, spark.createDataFrame([(album,) for album in "abcd"], "node string")
    )
    assert_rows_equal(
        result_df,
        [("a", 2, 1, 1, 1), ("b", 1, 1, 1, 1), ("c", 0, 1, 0, 2), ("d", 0, 0, 0, None)],
    )


def test_suggested_tags_come_from_top_neighbors(spark, forest):
    tag_scores = defaultdict(Counter)
    for src, _, dst, _ in TOP_K_ROWS:
        tag_scores[src].update(
            dict(product(get_album_tags(dst) - get_album_tags(src), [SCORES[src][dst]]))
        )
    result_df = suggest_tags(
        forest,
        spark.createDataFrame(ALBUM_TAGS, brute_force.EDGES_SCHEMA),
        n_neighbors=3,
        n_tags=2,
    )
    assert_rows_equal(
        result_df, brute_force.to_ranked_rows(brute_force.top_k(tag_scores, 2))
    )
