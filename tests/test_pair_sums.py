"""Tests for pairwise sums and the metrics derived from them."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from kinwalk.functions import group_sums, parcels
from kinwalk.models.communities import tag_communities
from tests import brute_force
from tests.brute_force import GRAPH_SCHEMA
from tests.compare import assert_rows_equal

MEMBERS = [
    (via, node, n % 3 or None, n % 4 or None)
    for n, (node, via) in enumerate(brute_force.make_skewed_graph(22))
]


def sum_by_pair(partial_sums) -> Counter:
    totals = Counter()
    for src, dst, partial_sum in partial_sums:
        totals[src, dst] += partial_sum
    return totals


EXPECTED = sum_by_pair(
    (a[1], b[1], a[2] * b[3])
    for a in MEMBERS
    for b in MEMBERS
    if a[0] == b[0] and a[2] and b[3]
)


def test_pair_sums_are_complete_when_groups_span_batches(monkeypatch):
    monkeypatch.setattr(parcels, "BYTES_AT_ONCE", 1)
    monkeypatch.setattr(group_sums, "TERMS_AT_ONCE", 7)
    monkeypatch.setattr(group_sums, "_SUMS_AT_ONCE", 30)
    members_table = pa.table(
        list(zip(*MEMBERS)), ["group", "member", "as_src", "as_dst"]
    ).sort_by("group")
    partial_sums = pa.Table.from_batches(
        group_sums.partial_pair_sums(members_table.to_batches(5))
    )
    assert sum_by_pair(row.values() for row in partial_sums.to_pylist()) == EXPECTED


def test_community_detection_uses_integer_node_ids(spark, staged):
    albums = ["abc", "abc", "xyz", "xyz", "cx", "音"]
    album_tags = [
        (str(album), tag) for album, tags in enumerate(albums) for tag in tags
    ]
    actual_df = tag_communities(
        spark.createDataFrame(album_tags, brute_force.EDGES_SCHEMA)
    )
    assert_rows_equal(
        actual_df.drop("n_albums"),
        [(tag, tags[0]) for tags in ("abc", "xyz", "音") for tag in tags],
    )
    assert {
        dict(table.rows.dtypes)["src"]
        for table in staged
        if "src" in table.rows.columns
    } == {"bigint"}
