"""Detect and drop training documents that overlap a benchmark, using a positional index of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinwalk.llm.phrase_index import PhraseIndex
from kinwalk.sources.scratch import StagedTable, materialize_and_clean_up


def detect_contamination(
    index: PhraseIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return `(doc_id, text_hash, n_words, n_hit, item_ids, contaminated)` for each indexed row.

    `n_hit` counts the words covered by a matching window from `benchmark(item_id, text)`; see
    `PhraseIndex.matches`. `item_ids` lists the distinct matched items, sorted as strings. Null and empty texts
    are never flagged, and an empty benchmark flags nothing. Duplicate rows are reported separately.
    """
    window_spec = "PARTITION BY segment, place ORDER BY first_word, last_word"
    prev_max_end = f"coalesce(max(last_word) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1)"
    hits = (
        index.matches(benchmark, window, slop)
        .selectExpr(
            "*",
            f"greatest(last_word - greatest(first_word - 1, {prev_max_end}), 0) AS n_new",
        )
        .groupBy("segment", "place")
        .agg(
            expr("sum(n_new) AS n_covered"),
            expr("array_sort(collect_set(item_id)) AS items"),
        )
    )
    return (
        index.documents()
        .join(hits, ["segment", "place"], "left")
        .selectExpr(
            "doc_id",
            "text_hash",
            "n_words",
            "coalesce(n_covered, 0) AS n_hit",
            "coalesce(items, array()) AS item_ids",
            "items IS NOT NULL AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the uncontaminated rows of `docs`, preserving all columns. Document ids need not be unique."""

    def find_contaminated_keys() -> DataFrame:
        contaminated = detect_contamination(
            PhraseIndex.build(docs), benchmark, window, slop
        ).filter("contaminated")
        return contaminated.selectExpr(
            "struct(doc_id, text_hash) AS document"
        ).distinct()

    contaminated_keys = StagedTable(
        materialize_and_clean_up(find_contaminated_keys)
    ).lookup()
    join_key = (
        "named_struct('doc_id', bigint(doc_id), 'text_hash', xxhash64(string(text)))"
    )
    keyed = docs.selectExpr("struct(*) AS row", f"{join_key} AS document")
    return keyed.join(contaminated_keys, "document", "left_anti").select("row.*")
