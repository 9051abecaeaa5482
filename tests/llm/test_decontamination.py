from __future__ import annotations

from kinwalk.llm import phrase_index, queries, queries_sql
from kinwalk.llm.decontamination import detect_contamination, drop_contaminated
from kinwalk.llm.phrase_index import PhraseIndex
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_checks_concurrently,
    documents,
    split_alphanumeric,
    make_text,
)

ITEMS_SCHEMA = "item_id int, text string"


def find_match_end(words, start, phrase, slop):
    remaining = list(phrase)
    for pos in range(start, min(start + len(phrase) + slop, len(words))):
        if words[pos] == remaining[0]:
            del remaining[0]
            if not remaining:
                return pos
    return None


def brute_force(rows, items, window, slop):
    for doc_id, text in rows:
        words, matched_positions, matched_ids = split_alphanumeric(text), set(), set()
        for item_id, item_words in (
            (item_id, split_alphanumeric(text))
            for item_id, text in items
            if item_id is not None
        ):
            for phrase in (
                item_words[pos : pos + window]
                for pos in range(max(len(item_words) - window + 1, bool(item_words)))
            ):
                for start in (
                    pos for pos, word in enumerate(words) if word == phrase[0]
                ):
                    if (end := find_match_end(words, start, phrase, slop)) is not None:
                        matched_positions.update(range(start, end + 1))
                        matched_ids.add(str(item_id))
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), bool(
            matched_positions
        )


def test_persisted_index_finds_exact_and_sloppy_phrase_matches(spark, tmp_path):
    rows = [
        (1, "So: THE quick, brown fox jumps"),
        (2, "the quick and very brown fox"),
        (3, "the quick"),
        (4, "brown"),
    ]
    PhraseIndex.build(documents(spark, rows).coalesce(1), str(tmp_path / "index"))
    index = PhraseIndex.load(spark, str(tmp_path / "index"))
    items = spark.createDataFrame([(7, "the quick brown fox")], ITEMS_SCHEMA)

    def check(slop, expected):
        assert_rows_equal(
            index.matches(items, 3, slop).drop("segment", "place"), expected
        )

    exact_matches = [(1, "7", 1, 4)]
    run_checks_concurrently(
        spark,
        lambda: check(0, exact_matches),
        lambda: check(1, exact_matches),
        lambda: check(2, [*exact_matches, (2, "7", 0, 5)]),
    )


def test_overlap_matches_brute_force_across_segments_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "SEGMENT_BYTES", 600)
    monkeypatch.setattr(phrase_index, "BLOCK_BYTES", 200)
    rows = [
        *((n, make_text(n, n, 5)) for n in range(60)),
        (70, make_text("long", 20_000, 9)),
        (71, "w1 " * 50),
        *EDGE_CASE_ROWS,
    ]
    items = [(n, make_text(-n, 3 + n % 6, 5)) for n in range(5, 14)]
    items += [(1, None), (2, "?!"), (None, "w1"), (3, "one"), (3, "one")]
    items += [(3, "中文 🙂"), (4, "w1 w1 w1 w1 w1"), (20, "that")]
    index = PhraseIndex.build(documents(spark, rows, "term segment"))
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)

    def check(window, slop):
        result_df = detect_contamination(
            index, benchmark.selectExpr("*", "0 AS wanted"), window, slop
        )
        assert_rows_equal(
            result_df.drop("text_hash"), brute_force(rows, items, window, slop)
        )

    run_checks_concurrently(
        spark,
        lambda: check(4, 0),
        lambda: check(6, 2),
        lambda: assert_rows_equal(
            detect_contamination(index, benchmark.limit(0)).drop("text_hash"),
            brute_force(rows, [], 4, 0),
        ),
        lambda: assert_rows_equal(
            detect_contamination(PhraseIndex.build(documents(spark, [])), benchmark), []
        ),
    )


def test_drops_only_contaminated_rows(spark):
    benchmark = spark.createDataFrame(
        [(1, "has no id"), (2, "A first text.")], ITEMS_SCHEMA
    )
    clean_df = drop_contaminated(
        documents(spark, EDGE_CASE_ROWS, "row document"), benchmark
    )
    assert clean_df.columns == ["doc_id", "text", "row", "document"]
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [
            row
            for row in EDGE_CASE_ROWS
            if row not in (EDGE_CASE_ROWS[4], EDGE_CASE_ROWS[7])
        ],
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, data_dir),
        queries_sql.BENCHMARK_OVERLAP,
        data_dir,
    )
