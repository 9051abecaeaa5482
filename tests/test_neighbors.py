"""Tests that top-k results are identical across search strategies."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, strategies

from kinwalk.functions.weights import MAX_VALUE_BY_TYPE, Scoring, Weights
from kinwalk.operators import root_groups, wide_nodes
from kinwalk.operators.connectivity import similarity_clusters
from kinwalk.operators.forest import Forest, ancestor_paths
from kinwalk.operators.neighbors import neighbors_of, top_k_similar
from kinwalk.operators.root_groups import RootGroups
from kinwalk.operators.scores import count_pairs, score_pairs, similarity_scores
from kinwalk.operators.serving import answer_requests, recommend
from kinwalk.sources.scratch import stage
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows

LINKS = brute_force.make_skewed_links(5)


@pytest.fixture(scope="module")
def forest(spark):
    return Forest.from_links(spark.createDataFrame(LINKS, brute_force.LINKS_SCHEMA))


def nodes(spark, names):
    return spark.createDataFrame([(name,) for name in names], "node string")


def expected_rows(k, decay="0.8", meeting="first", targets=None):
    return brute_force.to_ranked_rows(
        brute_force.top_k(
            brute_force.scores(LINKS, decay, meeting == "all"), k, targets
        )
    )


@pytest.mark.parametrize(
    ("k", "decay", "meeting"),
    [(3, "0.8", "first"), (500, "0.6", "first"), (5, "0.9", "all")],
)
def test_scan_matches_brute_force(forest, k, decay, meeting):
    actual_df = top_k_similar(forest, k, Scoring(float(decay), meeting))
    assert_rows_equal(actual_df.drop("weight"), expected_rows(k, decay, meeting))


@pytest.mark.parametrize(
    ("k", "decay", "meeting"), [(3, "0.8", "first"), (7, "0.80001", "all")]
)
def test_wide_root_search_matches_brute_force(
    forest, everything_is_large, monkeypatch, k, decay, meeting
):
    # Short signature runs leave most of the work to the pruned join. The second decay needs more than 64 bits.
    monkeypatch.setattr(wide_nodes, "SIGNATURES_PER_RUN", 8)
    assert 0 < RootGroups(forest).crowded.count() < forest.leaves.count()
    actual_df = top_k_similar(forest, k, Scoring(float(decay), meeting))
    assert_rows_equal(actual_df.drop("weight"), expected_rows(k, decay, meeting))


@pytest.mark.parametrize("wide", [False, True])
def test_top_k_filters_by_sources_and_targets(spark, forest, request, wide):
    if wide:
        request.getfixturevalue("everything_is_large")
    sources = [*brute_force.ids(25), "alone", "pair a"]
    targets = brute_force.ids(60)[12:]
    sources_df = nodes(spark, [*sources, "alone", "not a leaf"])
    untraced_forest = Forest(forest.steps, forest.n_trees, forest.max_depth)
    actual_df = top_k_similar(
        untraced_forest,
        4,
        sources=sources_df,
        targets=nodes(spark, targets),
        keep_empty=True,
    )
    expected = [row for row in expected_rows(4, targets=targets) if row[0] in sources]
    assert_rows_equal(
        actual_df.drop("weight"),
        [*expected, ("alone", None, None, None), ("pair a", None, None, None)],
    )


def test_approx_top_k_has_exact_scores_and_stays_within_tolerance(
    forest, everything_is_large, monkeypatch
):
    monkeypatch.setattr(wide_nodes, "SIGNATURES_PER_RUN", 8)
    actual = collect_rows(top_k_similar(forest, 5, tolerance=0.4))
    brute_force.assert_approx_top_k(actual, brute_force.scores(LINKS), 5, 0.4)
    assert {row[:3] for row in actual} != {row[:3] for row in expected_rows(5)}


def test_single_source_stages_only_its_own_subtrees(spark, staged):
    untraced_forest = Forest.from_links(
        spark.createDataFrame(LINKS, brute_force.LINKS_SCHEMA)
    )
    pair_df = spark.createDataFrame([("pair a", "pair b")], "src string, dst string")
    assert_rows_equal(
        neighbors_of(untraced_forest, ["pair a", "no leaf"]),
        [("pair a", 1, "pair b", 0.8)],
    )
    assert_rows_equal(
        score_pairs(untraced_forest, pair_df), [("pair a", "pair b", 0.8, 4)]
    )
    assert ancestor_paths(untraced_forest, nodes(spark, ["pair b"])).count() == 4
    assert max(table.count for table in staged) == 2 * untraced_forest.n_trees


def test_wide_root_replication_is_split_across_tasks(spark):
    root_df = spark.sql(
        "SELECT 'hub' AS root, 0 AS tree, sequence(1, 8192) AS leaves, sequence(0, 8191) AS wanted_in"
    )
    chunks = collect_rows(
        root_groups.assign_replication_tasks(root_df, 64).selectExpr(
            "spark_partition_id()", "wanted_in"
        )
    )
    assert sorted(bucket for _, buckets in chunks for bucket in buckets) == list(
        range(8192)
    )
    assert len({partition_id for partition_id, _ in chunks}) == len(chunks)
    assert (
        max(8192 * len(buckets) for _, buckets in chunks)
        <= root_groups.LEAVES_COPIED_AT_ONCE
    )


def test_score_table_is_complete_with_wide_roots(forest, everything_is_large):
    pairs = [
        (src, dst, score)
        for src, neighbors in brute_force.scores(LINKS).items()
        for dst, score in neighbors.items()
    ]
    expected = [
        (src, dst, float(score))
        for src, dst, score in pairs
        if score >= Fraction("0.16")
    ]
    assert_rows_equal(
        similarity_scores(forest, min_score=0.16).select("src", "dst", "score"),
        expected,
    )


def test_count_pairs_matches_brute_force(forest):
    assert count_pairs(forest) == sum(map(len, brute_force.scores(LINKS).values()))


@pytest.mark.parametrize("min_score", ["0.2", "0.47"])
def test_clusters_with_wide_roots_match_brute_force(
    forest, everything_is_large, min_score
):
    scores = brute_force.scores(LINKS)
    clusters = {leaf: {leaf} for leaf in scores}
    for src, neighbors in scores.items():
        merged = clusters[src].union(
            *(
                clusters[dst]
                for dst in neighbors
                if neighbors[dst] >= Fraction(min_score)
            )
        )
        clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (leaf, min(members), len(members)) for leaf, members in clusters.items()
    ]
    assert_rows_equal(similarity_clusters(forest, float(min_score)), expected)


def test_recommendations_match_brute_force_for_short_and_long_histories(
    spark, forest, monkeypatch
):
    monkeypatch.setattr(root_groups, "MEETINGS_PER_BUCKET", 400)
    histories = {
        1: ["End"],
        2: ["7", "07", "7", "no leaf", None],
        3: brute_force.ids(30),
        4: ["alone"],
        None: ["9"],
    }
    taggings = [
        (listener, album) for listener, albums in histories.items() for album in albums
    ]
    scores = brute_force.scores(LINKS)
    affinities = defaultdict(Counter)
    for listener, album in set(taggings) - {(None, "9")}:
        affinities[listener].update(
            {
                dst: score
                for dst, score in scores.get(album, {}).items()
                if dst not in histories[listener]
            }
        )
    actual_df = recommend(
        forest, spark.createDataFrame(taggings, "listener_id bigint, album string"), k=4
    )
    assert_rows_equal(
        actual_df, brute_force.to_ranked_rows(brute_force.top_k(affinities, 4))
    )


def test_mathematically_equal_scores_break_ties_by_id(spark):
    # Four meetings at depth 1 score the same as five at depth 2 in exact arithmetic, but not as doubles.
    links = [(tree, 1, leaf, "a") for tree in range(4) for leaf in ("a", "10")]
    links += [
        link
        for tree in range(4, 9)
        for leaf in "a9"
        for link in ((tree, 1, leaf, leaf), (tree, 2, leaf, "z"))
    ]
    actual_df = top_k_similar(
        Forest.from_links(spark.createDataFrame(links, brute_force.LINKS_SCHEMA))
    ).filter("src = 'a'")
    assert_rows_equal(
        actual_df.select("rank", "dst", "score"),
        [(1, "10", 3.2 / 9), (2, "9", 3.2 / 9)],
    )


def test_ties_are_preserved_when_weights_exceed_64_bits(spark):
    # At decay 0.9, nine meetings at depth 19 score exactly the same as ten at depth 20.
    meetings = [("x", 19)] * 9 + [("y", 20)] * 10 + [("z", 20)]
    links = [
        (
            tree,
            depth,
            f"{leaf}{group}",
            f"{'a' if depth >= meeting_depth else leaf}{group}",
        )
        for tree, (neighbor, meeting_depth) in enumerate(meetings)
        for group, name_mapping in enumerate(({}, {"x": "y", "y": "x"}))
        for leaf in ("a", name_mapping.get(neighbor, neighbor))
        for depth in range(1, meeting_depth + 1)
    ]
    actual_df = top_k_similar(
        Forest(stage(spark.createDataFrame(links, brute_force.LINKS_SCHEMA)), 20, 20),
        2,
        Scoring(0.9),
    )
    rows = sorted(collect_rows(actual_df.filter("src LIKE 'a%'")))
    assert [row[2] for row in rows] == ["x0", "y0", "x1", "y1"] and len(
        {row[3:] for row in rows}
    ) == 1


def test_responses_respect_per_request_list_size(spark, forest):
    request_rows = [
        (1, "End", 2),
        (2, "End", None),
        (3, "7", 2**31 - 1),
        (4, "End", 0),
        (5, None, 3),
        (6, "end", 3),
    ]
    requests_df = spark.createDataFrame(
        [*request_rows, (7, "alone", 3)],
        "request_id bigint, album string, list_size int",
    )
    rankings = {
        src: [dst for dst, _ in neighbors]
        for src, neighbors in brute_force.top_k(brute_force.scores(LINKS), 99).items()
    }
    expected = [
        (1, "ok", rankings["End"][:2]),
        (2, "ok", rankings["End"][:50]),
        (3, "ok", rankings["7"]),
        (4, "invalid", []),
    ]
    expected += [(5, "invalid", []), (6, "unknown", []), (7, "ok", [])]
    assert_rows_equal(answer_requests(forest, requests_df).drop("scores"), expected)


@given(
    strategies.integers(1, 999),
    strategies.integers(1, 5000),
    strategies.integers(1, 60),
)
def test_weights_are_exact_or_raise_on_overflow(decay_per_mille, n_trees, max_depth):
    decay = Fraction(decay_per_mille, 1000)
    try:
        weights = Weights(Scoring(float(decay), "all"), n_trees, max_depth)
    except ValueError:
        assert decay.denominator**max_depth * n_trees * max_depth > 10**35
    else:
        assert [Fraction(weight, weights.unit) for weight in weights.by_depth[:-1]] == [
            decay**depth for depth in range(1, max_depth + 1)
        ]
        assert (
            weights.value(1, max_depth) * n_trees <= MAX_VALUE_BY_TYPE[weights.sql_type]
        )
