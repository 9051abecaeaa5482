"""Synthetic texts, edge-case rows and reference word tokenizers for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kinwalk.session import run_concurrently
from tests.compare import connect

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r "),
    (9004, "One"),
    (None, "a row that has no id"),
    (9005, "a row that is there twice"),
    (9005, "a row that is there twice"),
    (9006, "one id with a first text"),
    (9006, "and that id with another"),
    (-7, "ÄRGER mit Umlauten \x00 中文 🙂"),
]


def make_text(seed: object, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(str(seed)).choices(range(vocab_size), k=n_words)
    )


def documents(
    spark: SparkSession, rows: list[tuple], conflicting_cols: str = ""
) -> DataFrame:
    """Create a `(doc_id, text)` DataFrame with a placeholder column for each name in `conflicting_cols`."""
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    return docs_df.selectExpr(
        "*", *(f"'filler' AS {name}" for name in conflicting_cols.split())
    )


def split_on_whitespace(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def split_alphanumeric(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def fetch(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def run_checks_concurrently(spark: SparkSession, *checks: Callable[[], object]) -> list:
    """Run checks concurrently, since a single check on a small input leaves most cores idle."""
    return run_concurrently(spark, lambda check: check(), checks)
