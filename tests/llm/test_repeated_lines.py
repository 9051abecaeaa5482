from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

from kinwalk.llm import queries, repeated_lines
from kinwalk.llm.repeated_lines import delete_repeated_runs, repeated_runs
from kinwalk.operators import skew
from kinwalk.sources import scratch
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_checks_concurrently,
    documents,
    fetch,
    make_text,
)


def brute_force(rows, min_lines=3, min_chars=100, min_docs=10):
    """Deduplicate lines by tracking every run seen so far.

    Runs of `2 * min_lines` or more lines split into two shorter runs, so they need not be enumerated.
    """
    seen_runs = set()
    results = {}
    doc_freq = Counter()
    for _, text in set(rows):
        doc_freq.update({line.strip(" \t\r") for line in (text or "").split("\n")})
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        lines = (text or "").split("\n")
        nonblank_indices, deleted_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\r")
        ], set()
        for start in range(len(nonblank_indices)):
            for end in range(
                start + 1, min(start + 2 * min_lines, len(nonblank_indices)) + 1
            ):
                run = tuple(
                    lines[i].strip(" \t\r") for i in nonblank_indices[start:end]
                )
                is_frequent = len(run) == 1 and doc_freq[run[0]] >= min_docs
                if run in seen_runs and (
                    is_frequent
                    or len(run) >= min_lines
                    or sum(map(len, run)) >= min_chars
                ):
                    deleted_indices.update(
                        range(
                            nonblank_indices[start],
                            (
                                nonblank_indices[end]
                                if end < len(nonblank_indices)
                                else len(lines)
                            ),
                        )
                    )
                seen_runs.add(run)
        deduplicated_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in deleted_indices
        )
        results[doc_id, text] = doc_id, deduplicated_text, len(deleted_indices)
    return [results[row] for row in rows]


def test_flags_entire_repeated_runs_and_ignores_short_repeats(spark):
    passage = make_text(1, 51)
    rows = [
        (1, f"a\nb\nc\nd\ne\n{passage}"),
        (2, "own\n b\r\n\nc\nd\ne\nend"),
        (3, f"a\nb\nother\n{passage}\nlast"),
        (4, "again\n" * 5 + "again"),
    ]
    runs = repeated_runs(documents(spark, rows)).drop("text_hash")
    assert_rows_equal(runs, [(2, 1, 5), (3, 3, 3), (4, 1, 5)])


def test_keeps_only_first_occurrence_of_frequent_short_lines(spark):
    # The boilerplate is synthetic test data.
    rows = [
        (n, f"Home\nSign in\n{make_text(n, 5)}\n Share this\r\n\n{make_text(-n, 5)}")
        for n in range(1, 11)
    ]
    rows += [(None, "Share this\nown\nShare this")]
    expected = [
        (None, "Share this\nown", 1),
        (1, f"Home\nSign in\n{make_text(1, 5)}\n{make_text(-1, 5)}", 2),
    ]
    expected += [(n, f"{make_text(n, 5)}\n{make_text(-n, 5)}", 4) for n in range(2, 11)]
    assert_rows_equal(delete_repeated_runs(documents(spark, rows)), expected)


def test_line_frequency_counts_distinct_documents_not_occurrences(spark):
    rows = [(n, f"Yes.\n{make_text(n, 5)}\nYes.") for n in range(9)]
    assert_rows_equal(repeated_runs(documents(spark, rows + rows)), [])
    assert repeated_runs(documents(spark, [*rows, (8, "Yes.")])).count() == 18


def test_deletions_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(skew, "LEAST_SHARE", 4)
    monkeypatch.setattr(scratch, "LOOKUP_ROWS", 0)
    rng = random.Random(1)
    lines = [
        "",
        "  ",
        "x",
        " x",
        "y",
        "z",
        "é" * 50,
        *(make_text(n, 2 * n) for n in range(1, 12)),
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for n in rng.sample(range(900), 150)
    ]
    rows += [
        (950, "\n".join(rng.choices("pqrstuvwxyz0123456789", k=30_000))),
        (None, "x\ny\nz"),
        rows[0],
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows, "runs row document lines n_lines_deleted")

    def check(*thresholds):
        deduplicated_df = delete_repeated_runs(docs, *thresholds)
        assert deduplicated_df.columns == docs.columns
        assert_rows_equal(
            deduplicated_df.select("doc_id", "text", "n_lines_deleted"),
            brute_force(rows, *thresholds),
        )

    run_checks_concurrently(
        spark,
        check,
        lambda: check(1, 1),
        lambda: check(5, 160),
        lambda: check(3, 100, 1),
        # No line can reach this document frequency, so every deletion must come from winnowing.
        lambda: check(3, 100, len(rows) + 1),
        lambda: check(5, 160, len(rows) + 1),
        lambda: assert_rows_equal(delete_repeated_runs(docs.limit(0)), []),
    )


def test_winnowing_selects_lines_at_expected_density():
    text = "\n".join(map(str, range(9000)))
    batch = pa.record_batch({"doc_id": [1], "text_hash": [0], "text": [text]})
    assert 1800 < len(repeated_lines._winnow(8, 1000, batch)[0]) < 2200


def test_query_matches_brute_force(spark, larger_data_dir):
    rows = fetch(larger_data_dir, "SELECT doc_id, text FROM documents")
    assert_rows_equal(
        queries.deduplicated_lines(spark, larger_data_dir), brute_force(rows)
    )
