from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kinwalk.llm import hamming_search, queries, queries_sql
from kinwalk.llm.hamming_search import MultiIndex, nearest_codes, sign_codes
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import run_checks_concurrently


def brute_force(query_rows, corpus_rows, k, exclude_self=True):
    for query_id in {query_id for query_id, _ in query_rows} - {None}:
        min_distances = {}
        for code in (
            code
            for row_id, code in query_rows
            if row_id == query_id and code is not None
        ):
            for candidate_id, candidate_code in corpus_rows:
                if None not in (candidate_id, candidate_code) and not (
                    exclude_self and candidate_id == query_id
                ):
                    distance = (
                        int.from_bytes(code, "little")
                        ^ int.from_bytes(candidate_code, "little")
                    ).bit_count()
                    min_distances[candidate_id] = min(
                        distance, min_distances.get(candidate_id, distance)
                    )
        top_k = sorted(min_distances.items(), key=lambda pair: pair[::-1])[:k]
        yield from [(query_id, rank, *pair) for rank, pair in enumerate(top_k, 1)] or [
            (query_id, None, None, None)
        ]


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 12),
    st.integers(1, 200),
    st.integers(1, 12),
    st.integers(1, 255),
    st.integers(0, 99),
)
def test_index_search_matches_brute_force(n_bytes, n_codes, k, max_byte, seed):
    codes = np.random.default_rng(seed).integers(
        0, max_byte, (n_codes + 3, n_bytes), np.uint8, endpoint=True
    )
    rows = list(enumerate(map(bytes, codes)))
    actual = MultiIndex(codes[3:], np.arange(3, n_codes + 3)).search(codes[:3], k)
    expected = sorted(
        [query_id, distance, neighbor_id]
        for query_id, _, neighbor_id, distance in brute_force(rows[:3], rows[3:], k)
    )
    assert actual.T.tolist() == expected


def test_search_avoids_full_scan_for_clustered_codes():
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.random((1000, 64)) < 0.5, 20, axis=0)
    codes = np.packbits(centroids ^ (rng.random(centroids.shape) < 0.04), axis=1)
    index = MultiIndex(codes, np.arange(len(codes)))
    index.search(codes[::400], 10)
    assert index.n_verified < 0.02 * 50 * len(codes)


def test_search_matches_brute_force_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(hamming_search, "SHARD_CODES", 90)
    monkeypatch.setattr(hamming_search, "BLOCK_QUERIES", 20)
    rng = random.Random(2)
    edge_cases = [
        (900, None),
        (None, b"abc"),
        (901, b""),
        (902, b"a"),
        (903, b"xyz"),
        (903, b"xyz"),
        (903, b"hos"),
    ]
    rows = [
        *((n, b"hot" if n % 3 == 0 else rng.randbytes(3)) for n in range(300)),
        *edge_cases,
    ]
    query_rows = [*rows[:300:7], *edge_cases]
    corpus_df, query_df = (
        spark.createDataFrame(data, "id int, code binary")
        for data in (rows, query_rows)
    )
    corpus_df = corpus_df.selectExpr("*", "0 AS rank", "0 AS tile")
    run_checks_concurrently(
        spark,
        lambda: assert_rows_equal(
            nearest_codes(query_df, corpus_df, 5), brute_force(query_rows, rows, 5)
        ),
        lambda: assert_rows_equal(
            nearest_codes(query_df, corpus_df, 400, False),
            brute_force(query_rows, rows, 400, False),
        ),
        lambda: assert_rows_equal(
            nearest_codes(query_df, corpus_df.limit(0)), brute_force(query_rows, [], 10)
        ),
        lambda: assert_rows_equal(nearest_codes(query_df.limit(0), corpus_df), []),
    )


def test_sign_codes_handles_edge_case_vectors(spark):
    rows = [
        (1, [1.0, -1.0, 0.0, None, float("nan"), 2.0]),
        (2, None),
        (3, []),
        (None, [1.0] * 9),
    ]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    assert_rows_equal(
        sign_codes(vectors), [(1, b"\x84"), (2, None), (3, None), (None, b"\xff\x80")]
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.hamming_neighbors(spark, data_dir),
        queries_sql.HAMMING_NEIGHBORS,
        data_dir,
    )
