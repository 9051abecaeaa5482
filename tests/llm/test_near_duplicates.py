from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from kinwalk.llm import near_duplicates, queries, queries_sql
from kinwalk.llm.batches import splitmix64
from kinwalk.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from kinwalk.llm.prefix_filter import PrefixJoin
from kinwalk.llm.set_sketch import SetSketch
from kinwalk.operators import skew
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_checks_concurrently,
    documents,
    make_text,
    split_on_whitespace,
)


def brute_force(rows, shingle_size):
    def get_shingles(text):
        words = split_on_whitespace(text)
        return {
            tuple(words[pos : pos + shingle_size])
            for pos in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (a, left), (b, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if 100 * len(left & right) >= 80 * len(left | right):
            low, high = sorted([group_ids[a], group_ids[b]])
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (doc_id, len(shingles), group_ids[doc_id], doc_id == group_ids[doc_id])
        for doc_id, shingles in shingle_sets
    ]


def edited(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def sketch_ranges(sketch: SetSketch, *spans: range) -> np.ndarray:
    elements = splitmix64(np.concatenate([np.array(span, np.uint64) for span in spans]))
    return sketch.registers(
        elements, np.repeat(range(len(spans)), list(map(len, spans))), len(spans)
    )


def test_merged_sketches_equal_sketch_of_union():
    sketch = SetSketch()
    singleton, small, large, union, empty = sketch_ranges(
        sketch, range(1), range(1, 9), range(5, 9000), range(9000), range(0)
    )
    assert np.array_equal(sketch.merge(singleton, sketch.merge(small, large)), union)
    assert not empty.any() and singleton.all()


@pytest.mark.parametrize("base", [1.001, 2.0])
@pytest.mark.parametrize(
    "n_left, n_right, n_common",
    [(9, 9, 8), (900, 900, 800), (400, 500, 400), (300, 900, 100)],
)
def test_likelihood_estimates_the_jaccard_index(base, n_left, n_right, n_common):
    sketch = SetSketch(base=base)
    starts = range(0, 400_000, 2000)
    left = sketch_ranges(sketch, *(range(start, start + n_left) for start in starts))
    right = sketch_ranges(
        sketch,
        *(
            range(start + n_left - n_common, start + n_left - n_common + n_right)
            for start in starts
        ),
    )
    estimates = sketch.jaccard(
        left, right, np.full(len(starts), n_left), np.full(len(starts), n_right)
    )
    true_jaccard = n_common / (n_left + n_right - n_common)
    assert abs(
        estimates.mean() - true_jaccard
    ) < 0.01 and estimates.min() > sketch.least_estimate(true_jaccard)


def test_rejects_invalid_config():
    for kwargs in ({"shingle_words": 0}, {"threshold": 0}, {"threshold": 0.01}):
        with pytest.raises(ValueError):
            SimilarityConfig(**kwargs)


def test_groups_match_brute_force_when_hot_buckets_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_WEIGHT", 8000)
    monkeypatch.setattr(skew, "LEAST_SHARE", 4)
    chain = [make_text("chain", 120)]
    for seed in range(12):
        chain.append(edited(chain[-1], 5, seed))
    # Many pairs of these variants lie just above or just below the similarity threshold.
    variants = [
        edited(make_text("family", 100), 3 + seed % 5, seed) for seed in range(90)
    ]
    long_text = make_text("long", 60_000, 10**6)
    boundary_texts = [
        "a b c d e",
        "A\tb c d e f",
        "p q r s",
        "p q r s t",
        "one",
        "one two",
        "one one",
    ]
    texts = [
        *chain,
        *variants,
        *[make_text("copied", 30)] * 60,
        long_text,
        edited(long_text, 500, 1),
        *boundary_texts,
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = documents(spark, rows, "label bucket kept n_shingles")
    run_checks_concurrently(
        spark,
        lambda: assert_rows_equal(
            near_duplicate_groups(docs, SimilarityConfig(2)), brute_force(rows, 2)
        ),
        lambda: assert_rows_equal(near_duplicate_groups(docs), brute_force(rows, 5)),
        lambda: assert_rows_equal(near_duplicate_groups(docs.limit(0)), []),
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_prefix_filter_has_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    sets = [
        set(rng.sample(range(n + n // 4 + 1), n))
        for n in rng.choices(range(1, 40), k=200)
    ]
    labels = [doc_id if doc_id % 3 else 0 for doc_id in range(len(sets))]
    rows = [
        (doc_id, 0, labels[doc_id], len(doc_set), element)
        for doc_id, doc_set in enumerate(sets)
        for element in doc_set
    ]
    elements = spark.createDataFrame(
        rows, "doc_id long, version long, label long, size long, element long"
    )
    candidate_pairs = {
        tuple(sorted((row.a, row.b)))
        for row in PrefixJoin(elements, percent / 100).candidates().collect()
    }
    cross_group_pairs = {
        (a, b) for a, b in combinations(range(len(sets)), 2) if labels[a] != labels[b]
    }
    similar_pairs = {
        (a, b)
        for a, b in cross_group_pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    assert similar_pairs and similar_pairs <= candidate_pairs < cross_group_pairs


def test_groups_templated_pages_without_all_pairs_comparison(spark, monkeypatch):
    counts = []
    original_candidates = PrefixJoin.candidates

    def spy_candidates(join):
        counts.append(original_candidates(join).count())
        return original_candidates(join)

    monkeypatch.setattr(PrefixJoin, "candidates", spy_candidates)
    monkeypatch.setattr(near_duplicates, "FEW_OUTSIDERS", 0)
    # Any two pages have a Jaccard similarity of about 0.74; the edited copies fall on both sides of the threshold.
    pages = [
        f"{make_text('template', 200, 10**6)} {make_text(page, 36, 10**6)}"
        for page in range(500)
    ]
    rows = [
        *enumerate(
            [*pages, *(edited(pages[i], 10 + i % 8, i) for i in range(100, 160))]
        ),
        *EDGE_CASE_ROWS,
    ]
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows), SimilarityConfig(2)),
        brute_force(rows, 2),
    )
    assert len(counts) == 1 and counts[0] < len(pages)


def test_large_group_is_not_replicated_for_each_band_with_a_non_member(
    spark, monkeypatch
):
    counts = []
    original_remaining_tiles = near_duplicates._remaining_tiles

    def spy_remaining_tiles(*args):
        parts = original_remaining_tiles(*args)
        counts.extend(part.count() for part in parts)
        return parts

    monkeypatch.setattr(near_duplicates, "_remaining_tiles", spy_remaining_tiles)
    # The last 12 documents are just below the threshold, but together they hash to most of the group's buckets.
    rows = [
        (
            doc_id,
            edited(make_text("group", 200, 10**6), 1 if doc_id < 300 else 13, doc_id),
        )
        for doc_id in range(312)
    ]
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows), SimilarityConfig(2)),
        brute_force(rows, 2),
    )
    assert 0 < sum(counts) < 4 * len(rows)


def test_duplicate_doc_ids_do_not_cause_join_fanout(spark, monkeypatch):
    counts = []
    original_map_groups = near_duplicates.batches.map_groups

    def spy_map_groups(tiles, *args):
        counts.append(tiles.count())
        return original_map_groups(tiles, *args)

    monkeypatch.setattr(near_duplicates.batches, "map_groups", spy_map_groups)
    rows = [
        (doc_id, f"{make_text(version, 300, 10**6)} end{doc_id}")
        for doc_id in range(2)
        for version in range(6)
    ]
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows)), brute_force(rows, 5)
    )
    assert max(counts) == len(rows)


def test_deduplication_keeps_one_row_per_group(spark):
    text = make_text(1, 200)
    rows = [
        (5, edited(text, 1, 1)),
        (3, text),
        (8, text),
        (4, make_text(2, 200)),
        *EDGE_CASE_ROWS,
    ]
    duplicate_rows = {rows[0], rows[2], (9006, "one id with a first text")}
    deduplicated_df = drop_near_duplicates(documents(spark, rows, "kept rank row"))
    assert deduplicated_df.columns == ["doc_id", "text", "kept", "rank", "row"]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), set(rows) - duplicate_rows
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir), queries_sql.NEAR_DUPLICATES, data_dir
    )
