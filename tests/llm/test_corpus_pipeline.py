from __future__ import annotations

import hashlib

import corpus_pipeline
from kinwalk.sources.scratch import stage
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import run_checks_concurrently, make_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = make_text("passage", 60)
ITEM = make_text("item", 20)
ORIGINAL = make_text("original", 300)
CLEAN_DOCS = [
    *((n, make_text(n, 40)) for n in range(100, 160)),
    (9, make_text("long", 50_000)),
]
EDGE_CASE_DOCS = [(10, None), (11, ""), (None, "no id"), (12, "twice")]
# The toxic and duplicate documents are synthetic test data.
TOXIC_DOCS = [(n, f"{make_text(n, 40)} you idiot") for n in range(200, 230)]
LINES = [make_text(f"line {n}", 60) for n in range(12)]
INJECTED_DOCS = [
    (1, f"{make_text(1, 30)}\n{PASSAGE}"),
    (2, f"{PASSAGE}\n{make_text(2, 30)}"),
    (3, ORIGINAL),
    (4, ORIGINAL),
    (5, f"{ORIGINAL} and a little more"),
    (6, f"{make_text(6, 30)} {ITEM.upper()} {make_text(7, 30)}"),
    (7, "\n".join(LINES)),
    (8, "\n".join([f"{LINES[0]} edited", *LINES[1:6], f"also {LINES[6]}", *LINES[7:]])),
]


def write_tables(spark, output_dir, rows) -> str:
    docs_df = spark.createDataFrame(
        [(n, text, None, "web", text and len(text) or 0) for n, text in rows],
        DOCUMENTS_SCHEMA,
    )
    docs_df.selectExpr(
        "*", "0 AS row", "0 AS n_lines_deleted", "0 AS ids"
    ).write.parquet(f"{output_dir}/documents.parquet")
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    spark.createDataFrame([(0, ITEM)], "item_id bigint, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path, plain_encode):
    data_dir = write_tables(
        spark,
        tmp_path / "full",
        [*CLEAN_DOCS, *TOXIC_DOCS, *INJECTED_DOCS, *EDGE_CASE_DOCS, EDGE_CASE_DOCS[-1]],
    )
    expected_docs = [
        *CLEAN_DOCS,
        *EDGE_CASE_DOCS,
        INJECTED_DOCS[0],
        (2, make_text(2, 30)),
        INJECTED_DOCS[2],
        INJECTED_DOCS[6],
    ]

    def check_stages():
        docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
        for (_, transform), dropped_ids in zip(
            corpus_pipeline.STAGES, [dict(TOXIC_DOCS).keys(), {4}, {5, 8}, {6}]
        ):
            result_df = stage(transform(spark, docs_df, data_dir))
            assert result_df.dtypes == docs_df.dtypes
            assert {row[0] for row in collect_rows(docs_df)} - {
                row[0] for row in collect_rows(result_df)
            } == dropped_ids
            docs_df = result_df
        assert_rows_equal(
            docs_df,
            [
                (n, text, None, "web", len(text or ""), 0, 0, 0)
                for n, text in expected_docs
            ],
        )

    def check_end_to_end():
        def build_expected_row(doc_id, text):
            return (
                doc_id,
                plain_encode(text),
                len(plain_encode(text)),
                hashlib.sha256(text.encode()).hexdigest(),
            )

        assert_rows_equal(
            corpus_pipeline.run(spark, data_dir),
            [build_expected_row(doc_id, text or "") for doc_id, text in expected_docs],
        )

    def check_empty_input():
        assert_rows_equal(
            corpus_pipeline.run(spark, write_tables(spark, tmp_path / "empty", [])), []
        )

    run_checks_concurrently(spark, check_stages, check_end_to_end, check_empty_input)


def test_dedup_documents_ignores_stored_duplicates_with_same_ids(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [(1, ORIGINAL), (2, ORIGINAL)])
    rows = [(n, make_text(n, 40), None, "web", 0) for n in (1, 2)]
    assert_rows_equal(
        corpus_pipeline.dedup_documents(
            spark, spark.createDataFrame(rows, DOCUMENTS_SCHEMA), data_dir
        ),
        rows,
    )


def test_dedup_lines_removes_short_boilerplate_and_drops_boilerplate_only_documents(
    spark,
):
    # The footer is synthetic test data.
    rows = [
        *((n, f"{make_text(n, 30)}\nBack to top") for n in range(12)),
        (12, "Back to top"),
    ]
    docs_df = spark.createDataFrame(
        [(n, text, None, "web", len(text)) for n, text in rows], DOCUMENTS_SCHEMA
    )
    expected_docs = [rows[0], *((n, make_text(n, 30)) for n in range(1, 12))]
    deduplicated_df = corpus_pipeline.dedup_lines(spark, docs_df, "")
    assert_rows_equal(
        deduplicated_df,
        [(n, text, None, "web", len(text)) for n, text in expected_docs],
    )
