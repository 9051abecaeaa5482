from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, lit, median

from kinwalk.llm import queries, term_sums
from kinwalk.llm.context_tree import ContextTree, byte_grams, score_texts
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_checks_concurrently,
    documents,
    fetch,
    make_text,
    split_on_whitespace,
)


def iter_bit_contexts(text, depth):
    """Yield `(bit prefix within the byte, preceding bytes, bit)` for each bit of the text and its end marker."""
    symbols = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for offset in range(depth, len(symbols)):
        bits = f"{symbols[offset]:08b}"
        yield from (
            (bits[:bit_index], symbols[offset - depth : offset], bits[bit_index])
            for bit_index in range(8)
        )


def log_weighted(counts: Counter, depth: int) -> float:
    """Return a node's log probability from its `(context, bit)` counts, by textbook context tree weighting (CTW)."""
    zeros, ones = (
        sum(n for (_, bit), n in counts.items() if bit == value) for value in "01"
    )
    log_kt = (
        math.lgamma(zeros + 0.5)
        + math.lgamma(ones + 0.5)
        - math.lgamma(zeros + ones + 1)
        - math.log(math.pi)
    )
    if depth == 0:
        return log_kt
    children = defaultdict(Counter)
    for (context, bit), n in counts.items():
        children[context[-1]][context[:-1], bit] += n
    log_split = sum(log_weighted(child, depth - 1) for child in children.values())
    return max(log_kt, log_split) + math.log(
        (1 + math.exp(-abs(log_kt - log_split))) / 2
    )


def build_context_trees(texts, depth):
    trees = defaultdict(Counter)
    for text in texts:
        for prefix, context, bit in iter_bit_contexts(text, depth):
            trees[prefix][context, bit] += 1
    return trees


def reference_tree_score(text, trees, depth):
    """Sum log10 bit probabilities, each the ratio of the training data's CTW probability with and without the bit."""
    return sum(
        n
        * (
            log_weighted(trees[prefix] + Counter([(context, bit)]), depth)
            - log_weighted(trees[prefix], depth)
        )
        for (prefix, context, bit), n in Counter(iter_bit_contexts(text, depth)).items()
    ) / math.log(10)


def reference_unigram_rows(rows, is_training):
    counts = Counter(
        token
        for doc_id, text in rows
        if is_training(doc_id)
        for token in [*split_on_whitespace(text), None]
    )
    total = counts.total()
    for doc_id, text in rows:
        tokens = [*split_on_whitespace(text), None]
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, not is_training(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def test_scores_match_reference_ctw(spark, monkeypatch):
    monkeypatch.setattr(term_sums, "COMMON_TERMS", 30)
    rows = [
        *((n, make_text(n, 12, 6)) for n in range(9)),
        (20, "la " * 30_000),
        (21, "x" * 99),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows, "score term value training")
    training_filter = expr("doc_id % 3 <> 0")

    def is_training(doc_id):
        return doc_id is not None and doc_id % 3 != 0

    def check_scores(depth):
        trees = build_context_trees(
            [text for doc_id, text in rows if is_training(doc_id)], depth
        )
        scores = [reference_tree_score(text, trees, depth) for _, text in rows]
        bits_per_byte = [
            -score / math.log10(2) / (len((text or "").encode()) + 1)
            for score, (_, text) in zip(scores, rows)
        ]
        expected = [
            (*unigram, *ctw)
            for unigram, *ctw in zip(
                reference_unigram_rows(rows, is_training), scores, bits_per_byte
            )
        ]
        actual = collect_rows(score_texts(docs_df, training_filter, depth))
        for actual_row, expected_row in zip(
            sorted(actual, key=repr), sorted(expected, key=repr), strict=True
        ):
            assert actual_row[:5] == expected_row[:5] and actual_row[
                5:
            ] == pytest.approx(expected_row[5:], rel=1e-6)

    def check_training_bits():
        counts = term_sums.count_terms(
            docs_df.selectExpr("coalesce(text, '') AS text", "true AS training"),
            byte_grams(2),
        )
        nats = -sum(
            log_weighted(tree, 2)
            for tree in build_context_trees([text for _, text in rows], 2).values()
        )
        assert ContextTree(counts, 2).training_bits() == pytest.approx(
            nats / math.log(2)
        )

    run_checks_concurrently(
        spark, lambda: check_scores(1), lambda: check_scores(3), check_training_bits
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    docs_df = documents(spark, [(1, "two words"), (2, None)])
    expected = [(1, True, 3, 0, 0, 0.0, 8.0), (2, True, 1, 0, 0, 0.0, 8.0)]
    run_checks_concurrently(
        spark,
        lambda: assert_rows_equal(
            score_texts(docs_df, lit(False), 1).drop("score"), expected
        ),
        lambda: assert_rows_equal(score_texts(docs_df.limit(0), lit(True), 1), []),
    )


def test_query_matches_reference_unigrams_and_compresses_held_out_texts(
    spark, data_dir
):
    scored_df = queries.language_model_scores(spark, data_dir)
    rows = fetch(data_dir, "SELECT doc_id, text FROM documents")
    expected = reference_unigram_rows(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2
    )
    assert_rows_equal(scored_df.drop("score", "bits_per_byte"), expected)
    assert 1 < scored_df.filter("held_out").agg(median("bits_per_byte")).first()[0] < 3
