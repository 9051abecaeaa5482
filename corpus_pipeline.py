"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes `(spark, docs, data_dir)`, and all but the last preserve the columns of `docs`. Null and empty
texts pass every filter and produce no tokens, very long texts are not truncated, and empty input gives empty output.
See each operator's docstring for other edge cases.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from kinwalk.llm.decontamination import drop_contaminated
from kinwalk.llm.near_duplicates import drop_near_duplicates
from kinwalk.llm.queries import load_default_tokenizer, train_toxicity_model
from kinwalk.llm.repeated_lines import delete_repeated_runs, find_original_versions
from kinwalk.llm.toxicity import drop_toxic
from kinwalk.sources.scratch import materialize_and_clean_up
from kinwalk.sources.tables import read_table


def filter_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, data_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines, update `n_chars`, and drop documents left blank by the removal."""
    deduped_df = delete_repeated_runs(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = expr("if(n_lines_deleted > 0, length(text), row.n_chars)")
        row = row.withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return (
        deduped_df.filter(r"n_lines_deleted = 0 OR text RLIKE r'\S'")
        .select(row.alias("row"))
        .select("row.*")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Line deduplication removes exactly the lines a near duplicate shares with its original. Documents that lost
    lines are therefore compared using both their current text and their original text from the `documents` table.
    """
    return drop_near_duplicates(
        docs,
        versions=find_original_versions(docs, read_table(spark, data_dir, "documents")),
    )


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents into `(doc_id, ids, n_tokens, decoded_sha256)`, hashing the text decoded from the ids."""
    encoded_df = load_default_tokenizer(spark).encode(docs, and_back=True)
    return encoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir))
    return docs
