"""Tests that edge log samples and sketches stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import UTC, date, datetime

import pytest

from kinwalk.operators import edge_log
from kinwalk.queries import edge_log as queries
from tests.brute_force import EDGES_SCHEMA
from tests.compare import assert_rows_equal, connect, collect_rows


@pytest.fixture(scope="module")
def log(larger_data_dir) -> list[tuple]:
    with connect(larger_data_dir) as conn:
        return conn.sql(
            "SELECT album, tag, listener_id FROM taggings WHERE album || tag IS NOT NULL"
        ).fetchall()


def group_by_tag(rows: list[tuple], column: int) -> dict[str, set]:
    values_by_tag = defaultdict(set)
    for row in rows:
        values_by_tag[row[1]].update({row[column]} - {None})
    return values_by_tag


def test_spelling_variants_normalize_only_case_width_accents_and_padding(spark):
    # Synthetic misspellings.
    vocabulary = spark.createDataFrame([("café",), ("Jazz",), ("jazz",)], "tag string")
    edges = [
        ("1", "café"),
        ("1", "café"),
        ("2", "　ＪＡＺＺ "),
        ("3", "jazz"),
        ("4", "jazz\t"),
    ]
    edges += [("5", "cafe"), (None, "JAZZ"), ("6", None), ("7", "")]
    result_df = edge_log.find_spelling_variants(
        spark.createDataFrame(edges, EDGES_SCHEMA), vocabulary
    )
    assert_rows_equal(
        result_df, [("café", "café", 2, 1), ("　ＪＡＺＺ ", "Jazz", 1, 1)]
    )


def test_samples_are_subsets_with_inverse_probability_weights(
    spark, larger_data_dir, log
):
    albums_by_tag = group_by_tag(log, 0)
    rows = collect_rows(queries.sample_hub_edges(spark, larger_data_dir))
    assert sorted(row[0] for row in rows) == sorted(albums_by_tag)
    for tag, n_albums, sample, weight in rows:
        assert sample == sorted(set(sample) & albums_by_tag[tag]) and len(
            sample
        ) == min(n_albums, 100)
        assert (
            n_albums == len(albums_by_tag[tag]) == pytest.approx(weight * len(sample))
        )


def test_samples_are_uniform_and_independent_between_tags(spark):
    edges = spark.range(8000).selectExpr(
        "string(id % 20) AS album", "string(id DIV 20) AS tag"
    )
    sample_counts = Counter(
        album
        for row in collect_rows(edge_log.sample_hub_edges(edges, size=5))
        for album in row[2]
    )
    assert len(sample_counts) == 20
    assert all(
        abs(n - 100) < 4 * math.sqrt(400 * 0.25 * 0.75) for n in sample_counts.values()
    )


def test_approx_reach_is_within_ten_percent(spark, larger_data_dir, log):
    rows = collect_rows(queries.approx_tag_reach(spark, larger_data_dir))
    for column, log_column in ((1, 0), (2, 2)):
        exact_counts = {
            tag: len(values) for tag, values in group_by_tag(log, log_column).items()
        }
        assert {row[0]: row[column] for row in rows} == pytest.approx(
            exact_counts, rel=0.1
        )


def test_daily_sketches_merge_over_any_date_range(spark):
    events = [
        ("", "x", None, 1),
        ("a", "x", 1, 2),
        ("a", "x", 1, 3),
        ("b", "x", 2, 3),
        ("c", None, 3, 3),
    ]
    rows = [
        (*event[:3], datetime(2025, 3, event[3], 23, tzinfo=UTC)) for event in events
    ]
    log_df = spark.createDataFrame(
        rows, f"{EDGES_SCHEMA}, listener_id bigint, received_at timestamp"
    )
    sketches = edge_log.build_daily_reach_sketches(log_df)
    assert_rows_equal(
        edge_log.estimate_tag_reach(sketches, last_day=date(2025, 3, 1)), [("x", 1, 0)]
    )
    assert_rows_equal(
        edge_log.estimate_tag_reach(sketches, first_day=date(2025, 3, 2)), [("x", 2, 2)]
    )


def test_finds_hubs_when_tag_cardinality_exceeds_sketch_capacity(spark):
    tag_sql = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 300 = 1 THEN 'hub' WHEN id % 1200 = 2 THEN 'no' ELSE string(id) END"
    edges = spark.range(120_000).selectExpr("'album' AS album", f"{tag_sql} AS tag")
    assert dict(collect_rows(edge_log.find_hub_tags(edges))) == pytest.approx(
        {"": 40_000, "hub": 400}, abs=120
    )


def test_approx_popular_tags_respect_frequency_and_error_bounds(
    spark, larger_data_dir, log
):
    degrees = Counter(row[1] for row in log)
    estimates = dict(collect_rows(queries.approx_popular_tags(spark, larger_data_dir)))
    assert {
        tag for tag, n in degrees.items() if n >= 0.002 * len(log)
    } <= estimates.keys()
    assert all(
        degrees[tag] >= 0.001 * len(log) >= abs(degrees[tag] - n)
        for tag, n in estimates.items()
    )


def test_degree_quantiles_are_within_rank_error(spark, larger_data_dir, log):
    rows = collect_rows(queries.approx_degree_quantiles(spark, larger_data_dir))
    assert len(rows) == 8
    for side, per_mille, degree in rows:
        degrees = sorted(Counter(row[side == "tag"] for row in log).values())
        rank = math.ceil(len(degrees) * per_mille / 1000) - 1
        tolerance = int(1 + 0.0005 * len(degrees))
        assert degree in degrees[rank - tolerance : rank + tolerance + 1]


def test_degree_quantiles_count_duplicates_and_skip_nulls(spark):
    edges = [
        ("", "x"),
        ("", "x"),
        ("", "7"),
        ("7", "x"),
        ("b", "x"),
        (None, "x"),
        ("c", None),
    ]
    result_df = edge_log.estimate_degree_quantiles(
        spark.createDataFrame(edges, EDGES_SCHEMA), per_mille=(500, 999)
    )
    assert_rows_equal(
        result_df,
        [("album", 500, 1), ("album", 999, 3), ("tag", 500, 1), ("tag", 999, 4)],
    )
