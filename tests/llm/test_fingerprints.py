from __future__ import annotations

import random
import tracemalloc
from itertools import pairwise
from string import ascii_lowercase
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from kinwalk.llm import quartile_digest
from kinwalk.llm.fingerprints import (
    compare_pairs,
    compare_versions,
    fingerprint_documents,
    likeness,
)
from tests.compare import assert_rows_equal
from tests.llm import plain_versions as plain
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_text


def digest_similarity(a: str, b: str) -> float:
    return (
        1
        - quartile_digest.digest_distances(
            *(quartile_digest.digests(pa.array([text])) for text in (a, b))
        )[0]
    )


def reference_similarity(a: str | None, b: str | None) -> float:
    return float(plain.likeness(plain.fingerprint(a), plain.fingerprint(b)))


@settings(deadline=None)
@given(
    strategies.lists(strategies.text(max_size=120), max_size=6),
    strategies.sampled_from([1, 3, 17, 1 << 16]),
)
def test_digests_match_reference_for_any_chunk_size(texts, chunk_size):
    with patch.object(quartile_digest, "BYTES_AT_ONCE", chunk_size):
        digests = quartile_digest.digests(pa.array(texts, pa.string()))
    assert [digest.tobytes().hex() for digest in digests] == list(
        map(plain.fingerprint, texts)
    )


@settings(deadline=None)
@given(strategies.text(max_size=300), strategies.text(max_size=300))
def test_similarity_is_bounded_symmetric_and_matches_reference(a, b):
    assert (
        0
        <= digest_similarity(a, a + b)
        == digest_similarity(a + b, a)
        <= digest_similarity(a, a)
        == 1
    )
    assert digest_similarity(a, a + b) == pytest.approx(reference_similarity(a, a + b))


@pytest.mark.parametrize("n_words", [100, 1000])
def test_similarity_decreases_as_more_text_is_replaced(n_words):
    rng = random.Random(n_words)
    vocabulary = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))) for _ in range(5000)
    ]
    original, replacement = (
        " ".join(rng.choices(vocabulary, k=n_words)) for _ in range(2)
    )
    prefix_lengths = [
        len(original) * percent // 100 for percent in (100, 99, 90, 60, 0)
    ]
    scores = [
        digest_similarity(original, original[:n] + replacement[n : len(original)])
        for n in prefix_lengths
    ]
    assert (
        all(a > b for a, b in pairwise(scores))
        and scores[1] > 0.85
        and scores[-1] < 0.8
    )


def test_empty_buckets_do_not_inflate_short_text_similarity():
    assert (
        max(
            digest_similarity("a", "b"),
            digest_similarity("", "b"),
            digest_similarity("cat", "dog"),
        )
        < 0.1
        < 0.5
        < digest_similarity("good morning", "good mornin")
    )


def test_triplet_counts_cover_long_text_with_bounded_memory():
    texts = pa.array(["short", "é" * 5_000_000 + "end"])
    tracemalloc.start()
    counts = quartile_digest.triplet_counts(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counts.sum(axis=1).tolist() == [6 * 5, 6 * 10_000_003] and peak < 8 << 20


def test_fingerprints_match_reference_for_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, make_text("long", 15_000))]
    result_df = fingerprint_documents(documents(spark, rows, "fingerprint row"))
    assert_rows_equal(
        result_df, [(doc_id, plain.fingerprint(text)) for doc_id, text in rows]
    )


def test_compare_versions_preserves_other_columns(spark):
    texts = [
        (make_text(1, 80), make_text(1, 70)),
        (None, ""),
        ("same", "same"),
        ("same", "same"),
        ("gone", None),
    ]
    schema = "note int, fingerprint int, text string, revised string"
    revisions = spark.createDataFrame([(7, 7, *pair) for pair in texts], schema)
    expected = [
        (7, plain.fingerprint(a), plain.fingerprint(b), reference_similarity(a, b))
        for a, b in texts
    ]
    assert_rows_equal(compare_versions(revisions, "revised"), expected)
    assert_rows_equal(compare_versions(revisions.limit(0), "revised"), [])


def test_compare_pairs_handles_skew_unknown_ids_and_column_collisions(
    spark, everything_is_large
):
    texts = {n: make_text(n % 3, 40 + n) for n in range(12)}
    fingerprints_df = fingerprint_documents(
        documents(spark, [*texts.items(), (0, texts[0]), (None, "no id")])
    )
    id_pairs = [
        *((0, n) for n in texts),
        *((n, 1) for n in texts),
        (0, 1),
        (0, 99),
        (None, 1),
        (None, None),
    ]
    pairs_df = spark.createDataFrame(id_pairs, "doc_id int, other_id int").selectExpr(
        "*", "1 AS salt", "'x' AS likeness"
    )
    expected = [
        (
            a,
            b,
            1,
            (
                reference_similarity(texts[a], texts[b])
                if {a, b} <= texts.keys()
                else None
            ),
        )
        for a, b in id_pairs
    ]
    assert_rows_equal(compare_pairs(pairs_df, fingerprints_df), expected)
    assert_rows_equal(compare_pairs(pairs_df.limit(0), fingerprints_df.limit(0)), [])


def test_similarity_is_null_for_malformed_fingerprints(spark):
    valid = plain.fingerprint("sound")
    rows = [
        (0, valid, valid),
        (1, valid, None),
        (2, "zz" * 68, valid),
        (3, valid[2:], valid),
        (4, valid + "\n", valid),
    ]
    result_df = spark.createDataFrame(rows, "n int, a string, b string").select(
        "n", likeness("a", "b")
    )
    assert_rows_equal(result_df, [(0, 1.0), *((n, None) for n in range(1, 5))])
