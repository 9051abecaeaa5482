from __future__ import annotations

import hashlib
import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinwalk.llm import queries
from kinwalk.llm.byte_pairs import Codec
from kinwalk.llm.vocabulary import Vocabulary, build_merge_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, fetch, make_text

EDGE_CASE_FRAGMENTS = [
    *"' \n\t\r\x1c\x85\xa0　stredlm01.-é中🙂́",
    "'ll",
    "'re",
    "the",
    "ing",
    "  ",
    "aaaa",
    "2024",
    "<|",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=60).map(
    "".join
) | st.text(st.characters(max_codepoint=0x7FF))


@pytest.fixture(scope="module")
def vocabulary(tokens):
    return Vocabulary(tokens, build_merge_table(tokens))


@pytest.fixture(scope="module")
def tiny_leaves(vocabulary):
    return Codec(vocabulary, leaf_size=2, piece_leaf_size=1)


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(TEXTS),
    leaf_size=st.sampled_from([2, 9, 999]),
    piece_leaf_size=st.sampled_from([1, 4, 48]),
)
def test_any_leaf_size_matches_reference_and_round_trips(
    vocabulary, plain_encode, texts, leaf_size, piece_leaf_size
):
    codec = Codec(vocabulary, leaf_size, piece_leaf_size)
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids.tolist() == plain_encode(text)
        assert codec.decode(ids) == text.encode()


@settings(deadline=None, max_examples=200)
@given(texts=st.tuples(TEXTS, TEXTS, TEXTS))
def test_join_is_associative_with_empty_list_as_identity(tiny_leaves, texts):
    join, (a, b, c, identity, expected) = tiny_leaves.join, tiny_leaves.encode(
        [*texts, "", "".join(texts)]
    )
    assert join(join(a, b), c) == join(a, join(b, c)) == expected
    assert join(a, identity) == join(identity, a) == a


def test_long_pieces_match_reference(vocabulary, plain_encode):
    letters = "".join(random.Random(0).choices("etaoin", k=30_001))
    texts = [
        "a" * 30_001,
        " " * 9_000 + "x",
        "-" * 7_777,
        "中" * 5_000,
        f"some words {letters} and more",
        "\n" * 5_001,
    ]
    assert [ids.tolist() for ids in Codec(vocabulary).encode(texts)] == list(
        map(plain_encode, texts)
    )


def test_decode_rejects_unknown_token_id(tiny_leaves):
    for unknown_id in (-1, 60_000):
        with pytest.raises(IndexError):
            tiny_leaves.decode([unknown_id])


def test_edge_case_rows_round_trip(spark, plain_encode):
    rows = [(1, make_text(1, 60_000)), (2, "<|endoftext|>"), *EDGE_CASE_ROWS]
    tokenizer = queries.load_default_tokenizer(spark)
    encoded_df = tokenizer.encode(documents(spark, rows, "ids"))
    expected = [
        (doc_id, plain_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(
        encoded_df.withColumn("decoded", tokenizer.decode("ids")), expected
    )
    assert_rows_equal(
        spark.sql("SELECT cast(NULL AS array<int>) AS ids").select(
            tokenizer.decode("ids")
        ),
        [(b"",)],
    )
    assert_rows_equal(tokenizer.encode(documents(spark, [])), [])


def test_query_digests_match_reference_encoding(spark, data_dir, plain_encode):
    def build_expected_row(doc_id, text):
        ids = plain_encode(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    rows = fetch(data_dir, "SELECT doc_id, coalesce(text, '') FROM documents")
    assert_rows_equal(
        queries.token_round_trip(spark, data_dir),
        [build_expected_row(*row) for row in rows],
    )
