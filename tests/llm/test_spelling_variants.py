from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from kinwalk.llm import batches, spelling_variants
from kinwalk.llm.sorted_scan import SortedLists
from kinwalk.llm.spelling_variants import count_words, group_variants
from kinwalk.sources.scratch import StagedTable
from tests.compare import assert_rows_equal
from tests.llm import plain_versions as plain
from tests.llm.corpus import documents

WORDS_SCHEMA = "word string, n bigint"
sorted_lists = strategies.sets(
    strategies.text("ab🙂", min_size=1, max_size=6), min_size=1, max_size=25
).map(sorted)


def make_dense_vocabulary(seed: int, n_words: int) -> dict[str, int]:
    """Generate word counts from few letters and count values, so near matches, doubled letters and ties are common."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abÿ～🙂", [5, 4, 1, 1, 1], k=rng.randint(1, 9)))
        for _ in range(n_words)
    )
    return {word: rng.choice([3, 3, 5, 6, 12, 24, 100]) for word in words}


@settings(deadline=None)
@given(strategies.lists(sorted_lists, min_size=1, max_size=4))
def test_scan_finds_exactly_the_single_edit_pairs_in_each_list(lists):
    strings = sum(lists, [])
    offsets = batches.lengths_to_offsets(np.array(list(map(len, lists))))
    matches = SortedLists(pa.array(strings), offsets).one_edit_from(
        np.arange(len(strings))
    )
    list_ids = batches.offsets_to_run_ids(offsets)
    expected = [
        (i, j, b[:-1] == a)
        for (i, a), (j, b) in product(enumerate(strings), repeat=2)
        if list_ids[i] == list_ids[j]
        and len(a) <= len(b)
        and plain.is_one_edit_apart(a, b)
    ]
    assert sorted(zip(matches.query, matches.match, matches.appended)) == expected


def test_scan_reuses_dp_rows_and_prunes_unmatchable_prefixes():
    def count_dp_rows(strings: list[str]) -> int:
        return (
            SortedLists(pa.array(strings), np.array([0, len(strings)]))
            .one_edit_from(np.array([0]))
            .n_rows_filled
        )

    assert (
        count_dp_rows(["spelling" + suffix for suffix in "abcde"])
        == len("spelling") + 5
    )
    assert count_dp_rows(["aaaaa", *(f"zz{n}" for n in range(100, 1000))]) == len(
        "aaaaa"
    ) + len("zz")


def test_groups_match_all_pairs_reference(spark):
    counts = make_dense_vocabulary(1, 900)
    assert_rows_equal(
        group_variants(spark.createDataFrame(counts.items(), WORDS_SCHEMA)),
        plain.spelling_groups(counts),
    )


def test_splitting_oversized_lists_preserves_results(
    spark, everything_is_large, monkeypatch
):
    monkeypatch.setattr(spelling_variants, "LIST_WEIGHT", 60)
    monkeypatch.setattr(spelling_variants, "SHARD_WEIGHT", 5_000)
    counts = make_dense_vocabulary(2, 400)
    result_df = group_variants(
        spark.createDataFrame(counts.items(), WORDS_SCHEMA), dominance=1.5
    )
    assert_rows_equal(result_df, plain.spelling_groups(counts, dominance=1.5))


def test_common_prefix_does_not_create_oversized_lists(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "LIST_WEIGHT", 5_000)
    words = spark.range(10_000, 15_000).selectExpr("'prefix' || id AS word", "id AS n")
    entries, _ = spelling_variants._build_candidate_lists(
        StagedTable(words, weight="count(1)")
    )
    assert (
        entries.groupBy("list").count().selectExpr("max(count)").first()[0]
        <= 5_000 / 27
    )


def test_resolves_long_variant_chains_and_handles_edge_case_rows(spark):
    chain = {"x" * n: 2**n for n in range(1, 20)}
    long_word = "ab" * 10_000
    counts = {
        **chain,
        long_word: 9,
        long_word[1:]: 3,
        long_word[:7000] + "c" + long_word[7001:]: 5,
        "twice": 4,
        "twine": 8,
    }
    edge_cases = [("twice", 0), (None, 5), ("", 5), ("twize", None), ("twine", -1)]
    rows = [*(counts | {"twine": 4}).items(), ("twine", 4), *edge_cases]
    words = spark.createDataFrame(rows, WORDS_SCHEMA).selectExpr(
        "*", "0 AS form", "0 AS size", "0 AS list"
    )
    assert_rows_equal(group_variants(words), plain.spelling_groups(counts))


def test_count_words_tokenizes_letter_runs_and_lowercases_only_ascii(spark):
    rows = [
        (1, "Hello HELLO,hello2 four ÉCOLE"),
        (1, "Hello HELLO,hello2 four ÉCOLE"),
        (2, None),
        (3, ""),
    ]
    rows += [
        (None, "École écoleĀécole_école four"),
        (4, "lonely " + "again " * 100_000),
    ]
    expected = [("hello", 6), ("École", 3), ("école", 3), ("again", 100_000)]
    assert_rows_equal(count_words(documents(spark, rows, "word n")), expected)


def test_handles_empty_corpus_and_rejects_invalid_dominance(spark):
    assert_rows_equal(group_variants(count_words(documents(spark, []))), [])
    with pytest.raises(ValueError, match="dominance"):
        group_variants(spark.createDataFrame([], WORDS_SCHEMA), dominance=1)
