"""Tests that streams neither lose nor duplicate records after a stop or a mid-batch crash."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from itertools import combinations

import pytest

from kinwalk.operators.forest import Forest
from kinwalk.streaming.tags import TagCooccurrence
from tests.brute_force import LINKS_SCHEMA
from tests.compare import assert_rows_equal

TAGGINGS_SCHEMA = "delivery int, tagging_id bigint, album string, tag string, tagged_at timestamp, received_at timestamp"


def timestamp_at_hour(hour: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hour)


def test_tags_of_small_albums_are_paired_without_join(spark, tmp_path, monkeypatch):
    monkeypatch.delattr("kinwalk.operators.skew.Pairing.rows")
    edges = [("1", tag, False) for tag in "wxyz"] + [
        ("1", "y", True),
        ("1", "z", True),
        ("2", "w", False),
    ]
    batch_df = spark.createDataFrame(edges, "album string, tag string, is_new boolean")
    job = TagCooccurrence(batch_df, str(tmp_path))
    job.store(batch_df, 0)
    assert_rows_equal(
        job.result(), [(a, b, 1) for a, b in combinations("wxyz", 2) if b in "yz"]
    )


def test_higher_fan_in_delays_compaction(spark, tmp_path):
    batch_df = spark.createDataFrame(
        [("x", "y", 1)], "tag_a string, tag_b string, n_albums bigint"
    )
    counts_table = TagCooccurrence(batch_df, str(tmp_path)).counts
    compacted_dir_counts = []
    for batch_id in range(5):
        counts_table.upsert(batch_id, batch_df)
        compacted_dir_counts.append(len(counts_table.unused_folders()))
    assert compacted_dir_counts == [0, 0, 0, 3, 0]
    assert_rows_equal(counts_table.read(), [("x", "y", 5)])
