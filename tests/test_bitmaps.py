"""Tests for the compressed bitmap encoding of visit histories and via members."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinwalk.functions import bitmaps
from kinwalk.operators import skew, walk_index
from kinwalk.operators.walk import WalkSettings, grow_forest
from kinwalk.operators.walk_index import BOTH_HOPS, FIRST_HOP, store_walk_index
from tests import brute_force
from tests.brute_force import GRAPH_SCHEMA
from tests.compare import assert_rows_equal

IDS = st.integers(0, 99) | st.integers(2**36 - 40, 2**36 + 40) | st.integers(0, 2**62)


def decode_bitmap(words: list[int]) -> list[int]:
    ids = [word for word in words if word >= 0]
    for key, mask in (divmod(word + 2**63, 2**32) for word in words if word < 0):
        ids += [32 * key + bit for bit in range(32) if mask >> bit & 1]
    return sorted(ids)


def split(histories: list[list[int]], n_pages: int = 1) -> list[list[dict]]:
    own_ids = pa.array([0] * len(histories))
    n_pages = pa.array([n_pages] * len(histories))
    return bitmaps.split_histories(
        pa.array(histories, pa.list_(pa.int64())), own_ids, n_pages
    ).to_pylist()


def encode_bitmap(history: list[int]) -> list[int]:
    return split([history])[0][0]["words"]


@settings(deadline=None)
@given(st.lists(IDS), st.lists(IDS))
def test_merging_histories_preserves_visits_without_increasing_size(left, right):
    merged = encode_bitmap(encode_bitmap(left) + encode_bitmap(right))
    assert decode_bitmap(merged) == sorted(left + right)
    assert merged == encode_bitmap(left + right) and len(merged) <= len(left + right)


def test_dense_history_uses_two_bits_per_visit():
    assert len(encode_bitmap([*range(3200), *range(3200)])) == 200


def test_hub_is_probed_once_per_page_and_sql_decoding_matches(spark, monkeypatch):
    monkeypatch.setattr(bitmaps, "_WORDS_AT_ONCE", 100)
    rng = random.Random(1)
    histories = [
        [],
        [2**40, 2**40 + 1],
        *(rng.choices(range(3000), k=n) for n in (1, 30, 5000)),
    ]
    probe_lists = split(histories, n_pages=7)
    assert [len({probe["page"] for probe in probes}) for probes in probe_lists] == list(
        map(len, probe_lists)
    ) and len(probe_lists[-1]) == 7

    probes_df = spark.createDataFrame(
        zip(probe_lists), "probes array<struct<page: bigint, words: array<bigint>>>"
    )
    page_sql = bitmaps.page_id_sql(bitmaps.word_key_sql("word"), "7")
    is_routed_sql = f"exists(probes, probe -> probe.page = {page_sql} AND array_contains(probe.words, word))"
    misrouted_sql = f"filter(probes[0].words, word -> NOT {is_routed_sql})"
    rows = probes_df.selectExpr(
        bitmaps.visits("probes[0].words"),
        bitmaps.n_visits("probes[0].words"),
        misrouted_sql,
    ).collect()
    assert [(sorted(ids), n, misrouted) for ids, n, misrouted in rows] == [
        (sorted(history), len(history), []) for history in histories
    ]


@pytest.mark.parametrize(
    ("repeats", "visits_per_row"), [(BOTH_HOPS, 20), (FIRST_HOP, 10**6)]
)
def test_walks_through_multi_page_hub_match_brute_force(
    spark, tmp_path, monkeypatch, repeats, visits_per_row
):
    monkeypatch.setattr(walk_index, "BLOCKS_PER_PAGE", 3)
    edges = [(str(node), f"tag {node % 50}") for node in range(400)]
    edges += [(str(node), "hub") for node in range(400) if node % 3] + [
        ("10", "hub"),
        ("77", "hub"),
    ] * 3
    edges += [("everywhere", f"tag {tag}") for tag in range(50)] * 4
    index = store_walk_index(
        spark.createDataFrame(edges, GRAPH_SCHEMA), str(tmp_path), repeats
    )
    assert index.members.join(
        index.edges.filter("via = 'hub'"), "via_id", "left_semi"
    ).count() in (4, 5)

    monkeypatch.setattr(skew, "GROUP_LIMIT", visits_per_row)
    expected = brute_force.walk(edges, 4, 4, distinct_second_hop=repeats == FIRST_HOP)
    assert_rows_equal(grow_forest(index, WalkSettings(4, 4)).steps, expected)
