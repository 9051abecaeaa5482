"""Tests for the models on held-out data and edge-case inputs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import permutations, product

import numpy as np
import pytest

from kinwalk.models import next_tags
from kinwalk.models.categories import predict_categories
from kinwalk.models.communities import tag_communities
from kinwalk.models.embeddings import tag_embeddings
from kinwalk.models.next_tags import predict_next_tags
from kinwalk.models.relevance import predict_relevance
from kinwalk.queries import models
from kinwalk.queries.sql_parts import EXPORT_CTES
from tests.brute_force import (
    EDGES_SCHEMA,
    EDGE_CASE_IDS,
    to_ranked_rows,
    make_skewed_graph,
    top_k,
)
from tests.compare import assert_rows_equal, connect, collect_rows

BEFORE_CUTOFF = "< TIMESTAMPTZ '2025-04-16 00:00:00+00'"

# Albums x0, x1, ... are each tagged with four of the first seven edge-case IDs, and y0, y1, ... with four of the rest.
THEME_X = EDGE_CASE_IDS[:7]
THEME_Y = EDGE_CASE_IDS[7:]
TWO_THEME_EDGES = [
    (f"{prefix}{album}", tags[(album + offset) % 7])
    for prefix, tags in (("x", THEME_X), ("y", THEME_Y))
    for album in range(7)
    for offset in range(4)
]


@pytest.fixture(scope="module")
def fetch(larger_data_dir):
    with connect(larger_data_dir) as connection:
        yield lambda sql: connection.sql(sql).fetchall()


@pytest.fixture(scope="module")
def tags_of(fetch) -> dict[str, frozenset]:
    albums = fetch(
        f"WITH {EXPORT_CTES} SELECT album, list(tag) FROM sets GROUP BY album"
    )
    return {album: frozenset(tags) for album, tags in albums}


@pytest.fixture(scope="module")
def shared(tags_of) -> Counter:
    return Counter(pair for tags in tags_of.values() for pair in permutations(tags, 2))


def test_embeddings_place_tags_near_their_top_jaccard_neighbor(
    spark, larger_data_dir, tags_of, shared
):
    tag_counts = Counter(tag for tags in tags_of.values() for tag in tags)
    rows = collect_rows(models.tag_embeddings(spark, larger_data_dir))
    assert {row[:2] for row in rows} == {
        (tag, n) for tag, n in tag_counts.items() if n >= 5
    }
    vocabulary = [row[0] for row in rows]
    vectors = np.array([row[2] for row in rows])
    assert vectors.shape[1] == 32 and np.allclose(np.linalg.norm(vectors, axis=1), 1)

    in_top_decile = []
    for tag, cosines in zip(vocabulary, vectors @ vectors.T):
        if tag_counts[tag] >= 20:
            jaccard_scores = [
                shared[tag, other]
                / (tag_counts[tag] + tag_counts[other] - shared[tag, other])
                for other in vocabulary
            ]
            neighbor_rank = (cosines >= cosines[np.argmax(jaccard_scores)]).sum() - 1
            in_top_decile.append(neighbor_rank <= math.ceil((len(vocabulary) - 1) / 10))
    assert np.mean(in_top_decile) > 0.9


def test_embeddings_separate_themes_and_exclude_rare_tags(spark):
    rows = collect_rows(
        tag_embeddings(
            spark.createDataFrame([*TWO_THEME_EDGES, ("x0", "rare")], EDGES_SCHEMA),
            min_albums=2,
        )
    )
    assert {row[0] for row in rows} == {tag for _, tag in TWO_THEME_EDGES}
    for tag, _, vector in rows:
        nearest = sorted(rows, key=lambda row: -np.dot(row[2], vector))[:7]
        assert {row[0] in THEME_X for row in nearest} == {tag in THEME_X}


def test_communities_have_high_modularity(spark, larger_data_dir, tags_of, shared):
    community_by_tag = {
        tag: community
        for tag, _, community in collect_rows(
            models.tag_communities(spark, larger_data_dir)
        )
    }
    assert community_by_tag.keys() == set().union(*tags_of.values())
    assert all(
        label <= tag and community_by_tag[label] == label
        for tag, label in community_by_tag.items()
    )
    volume, total_weight = Counter(), shared.total()
    for (tag, _), weight in shared.items():
        volume[community_by_tag[tag]] += weight / total_weight
    internal_fraction = (
        sum(
            weight
            for (a, b), weight in shared.items()
            if community_by_tag[a] == community_by_tag[b]
        )
        / total_weight
    )
    assert internal_fraction - sum(fraction**2 for fraction in volume.values()) > 0.55


def test_communities_do_not_span_connected_components(spark):
    album_tags = [
        (f"{theme} {album}", f"{theme}{tag}")
        for theme in "xy"
        for album in range(3)
        for tag in range(6)
    ]
    actual_df = tag_communities(
        spark.createDataFrame([*album_tags, ("solo", "")], EDGES_SCHEMA)
    )
    assert_rows_equal(
        actual_df,
        [(f"{theme}{tag}", 3, f"{theme}0") for theme in "xy" for tag in range(6)]
        + [("", 1, "")],
    )


def test_communities_merge_when_no_single_tag_move_improves_modularity(spark):
    # Each theme has two strongly linked tag pairs, ab and cd, with weaker links between them.
    albums = ["ab"] * 4 + ["cd"] * 4 + ["abcd"]
    album_tags = [
        (f"{theme} {n}", f"{theme}{tag}")
        for theme in range(6)
        for n, tags in enumerate(albums)
        for tag in tags
    ]
    actual_df = tag_communities(spark.createDataFrame(album_tags, EDGES_SCHEMA))
    assert_rows_equal(
        actual_df,
        [(f"{theme}{tag}", 5, f"{theme}a") for theme in range(6) for tag in "abcd"],
    )


def test_next_tags_outperform_popularity_baseline(spark, larger_data_dir, fetch):
    train_tags, holdout = defaultdict(set), set()
    valid_filter = "album IS NOT NULL AND tag IN (SELECT tag FROM tag_vocabulary)"
    for album, tag, is_train in fetch(
        f"SELECT album, tag, received_at {BEFORE_CUTOFF} FROM taggings WHERE {valid_filter}"
    ):
        if is_train:
            train_tags[album].add(tag)
        else:
            holdout.add((album, tag))
    popular_tags = [
        tag
        for tag, _ in Counter(
            tag for tags in train_tags.values() for tag in tags
        ).most_common(100)
    ]
    baseline = {
        (album, tag)
        for album in train_tags
        for tag in [tag for tag in popular_tags if tag not in train_tags[album]][:10]
    }

    predicted = {
        (album, tag)
        for album, _, tag, _ in collect_rows(
            models.missing_tag_model(spark, larger_data_dir)
        )
    }
    assert Counter(album for album, _ in predicted) == dict.fromkeys(train_tags, 10)
    assert not any(tag in train_tags[album] for album, tag in predicted)
    assert len(predicted & holdout) > 2 * len(baseline & holdout)


def test_next_tags_use_all_cooccurring_tags_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(next_tags, "MODEL_CELLS_PER_TILE", 1000)
    album_tags = set(make_skewed_graph(15, n_vias=70, n_edges=500))
    tag_albums = defaultdict(set)
    for album, tag in album_tags:
        tag_albums[tag].add(album)
    scores = {album: {} for album, _ in album_tags}
    for album, tag in set(product(scores, tag_albums)) - album_tags:
        rates = (
            len(tag_albums[known] & tag_albums[tag]) / (len(tag_albums[known]) + 5)
            for known in tag_albums
            if album in tag_albums[known]
        )
        scores[album][tag] = sum(int(rate * 10**9) for rate in rates) / 10**9 + len(
            tag_albums[tag]
        ) / len(scores)
    assert_rows_equal(
        predict_next_tags(spark.createDataFrame(list(album_tags), EDGES_SCHEMA), k=4),
        to_ranked_rows(top_k(scores, 4)),
    )


def test_next_tags_return_fewer_than_k_when_candidates_are_exhausted(spark):
    album_tags = [
        ("all", "x"),
        ("all", "y"),
        ("all", ""),
        ("", "x"),
        ("two", "x"),
        ("two", "y"),
    ]
    actual_df = predict_next_tags(spark.createDataFrame(album_tags, EDGES_SCHEMA))
    assert_rows_equal(
        actual_df.drop("score"), [("", 1, "y"), ("", 2, ""), ("two", 1, "")]
    )


def test_relevance_outperforms_constant_and_jaccard_baselines(
    spark, larger_data_dir, fetch, tags_of
):
    judgments_sql = "FROM pair_judgments WHERE album_a || album_b IS NOT NULL AND"
    [(base_rate,)] = fetch(
        f"SELECT avg(is_similar::INT) {judgments_sql} judged_at {BEFORE_CUTOFF}"
    )
    holdout = fetch(
        f"SELECT judgment_id, album_a, album_b, is_similar {judgments_sql} NOT judged_at {BEFORE_CUTOFF}"
    )
    probabilities = dict(
        collect_rows(models.pair_relevance_model(spark, larger_data_dir))
    )
    assert probabilities.keys() == {row[0] for row in holdout}

    def compute_jaccard(a: str, b: str) -> float:
        tags_a = tags_of.get(a, set())
        tags_b = tags_of.get(b, set())
        return len(tags_a & tags_b) / max(len(tags_a | tags_b), 1)

    labeled_rows = [
        (label, probabilities[key], compute_jaccard(a, b))
        for key, a, b, label in holdout
        if label is not None
    ]
    labels, predicted, jaccard_scores = np.array(labeled_rows).T

    def compute_roc_auc(scores: np.ndarray) -> float:
        return (
            np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1
        ) / 2

    assert np.mean((predicted - labels) ** 2) < 0.8 * np.mean((base_rate - labels) ** 2)
    assert compute_roc_auc(predicted) > compute_roc_auc(jaccard_scores)


def test_relevance_is_symmetric_and_handles_unknown_albums(spark):
    albums = sorted({album for album, _ in TWO_THEME_EDGES})
    judgments = [(a, b, a[0] == b[0]) for a, b in permutations(albums[1:], 2)] + [
        ("x1", "x1", None),
        (None, "", True),
    ]
    query_pairs = [
        ("x0", "x4"),
        ("x4", "x0"),
        ("x0", "y4"),
        ("x0", "unknown"),
        ("x0", None),
    ]
    actual_df = predict_relevance(
        spark.createDataFrame(
            judgments, "album_a string, album_b string, is_similar boolean"
        ),
        spark.createDataFrame(query_pairs, "album_a string, album_b string"),
        spark.createDataFrame(TWO_THEME_EDGES, EDGES_SCHEMA),
    )
    probabilities = {row[:2]: row[2] for row in collect_rows(actual_df)}
    assert (
        probabilities.keys() == set(query_pairs[:4])
        and 0 < probabilities["x0", "unknown"] < 1
    )
    assert (
        probabilities["x0", "x4"]
        == probabilities["x4", "x0"]
        > 0.5
        > probabilities["x0", "y4"]
    )


def test_relevance_returns_base_rate_for_single_class_training_data(spark):
    rows = [("a", "b", True), ("a", "a", None), (None, "b", False)]
    judgments_df = spark.createDataFrame(
        rows, "album_a string, album_b string, is_similar boolean"
    )
    actual_df = predict_relevance(
        judgments_df, judgments_df, spark.createDataFrame([], EDGES_SCHEMA)
    )
    assert_rows_equal(actual_df, [("a", "b", True, 1.0), ("a", "a", None, 1.0)])


def test_categories_are_accurate_and_depend_only_on_tag_set(
    spark, larger_data_dir, fetch, tags_of
):
    labels = dict(fetch("FROM album_categories"))
    rows = collect_rows(models.album_category_model(spark, larger_data_dir))
    assert sorted(row[0] for row in rows) == sorted(tags_of)
    assert (
        np.mean(
            [
                predicted == labels[album]
                for album, fold, predicted in rows
                if fold == "test"
            ]
        )
        > 0.8
    )
    assert len({(tags_of[album], predicted) for album, _, predicted in rows}) == len(
        set(tags_of.values())
    )


def test_albums_with_unseen_tags_get_the_most_frequent_category(spark):
    album_tags = [("a", "x"), ("b", "x"), ("unlike any", "z"), ("unsure", "x")]
    album_tags += [(album, tag) for album in ("c", "like c") for tag in ("", "y")]
    labels = [
        ("a", "talk"),
        ("b", "talk"),
        ("c", "music"),
        ("unsure", None),
        ("untagged", "news"),
    ]
    actual_df = predict_categories(
        spark.createDataFrame(album_tags, EDGES_SCHEMA),
        spark.createDataFrame(labels, ["album", "category"]),
    )
    expected = dict.fromkeys(
        ("a", "b", "unlike any", "unsure"), "talk"
    ) | dict.fromkeys(("c", "like c"), "music")
    assert_rows_equal(actual_df, expected.items())
