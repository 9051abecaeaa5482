"""Tests that recommendations over narrow roots sum per-album neighbor lists, each computed once."""

from __future__ import annotations

from collections import Counter

from kinwalk.operators import serving
from kinwalk.operators.forest import Forest
from kinwalk.operators.root_groups import RootGroups
from tests import brute_force
from tests.compare import assert_rows_equal


def test_short_and_long_histories_match_brute_force_without_root_replication(
    spark, monkeypatch
):
    monkeypatch.delattr(RootGroups, "bag_partners")
    monkeypatch.setattr(serving, "ENTRIES_PER_LISTENER", 400)
    links = [*brute_force.make_skewed_links(23), (0, 1, "lone", "lone")]
    scores = brute_force.scores(links)
    albums = brute_force.ids(60)
    histories = [
        albums[:1],
        albums[3:5],
        albums[9:14],
        albums[::2],
        ["lone"],
        ["lone", "7", "no leaf"],
        albums,
    ]
    affinities = {}
    for listener, history in enumerate(histories):
        score_totals = sum(
            (Counter(scores.get(album, {})) for album in history), Counter()
        )
        affinities[listener] = {
            album: total
            for album, total in score_totals.items()
            if album not in history
        }
    rows = [
        (listener, album)
        for listener, history in enumerate(histories)
        for album in history
    ] * 2
    taggings_df = spark.createDataFrame(
        [*rows, (None, "7"), (0, None)], "listener_id bigint, album string"
    )
    actual_df = serving.recommend(
        Forest.from_links(spark.createDataFrame(links, brute_force.LINKS_SCHEMA)),
        taggings_df,
        4,
    )
    assert_rows_equal(
        actual_df, brute_force.to_ranked_rows(brute_force.top_k(affinities, 4))
    )
