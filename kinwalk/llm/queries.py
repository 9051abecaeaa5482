"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables and processes a full table."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, sha2

from kinwalk.llm.byte_pairs import Tokenizer, iter_token_ids
from kinwalk.llm.context_tree import score_texts
from kinwalk.llm.decontamination import detect_contamination
from kinwalk.llm.hamming_search import nearest_codes, sign_codes
from kinwalk.llm.languages import LanguageModel
from kinwalk.llm.licenses import BASE_PHRASES, TEMPLATES, scan_licenses
from kinwalk.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from kinwalk.llm.phrase_index import PhraseIndex
from kinwalk.llm.repeated_lines import delete_repeated_runs
from kinwalk.llm.toxicity import ToxicityModel
from kinwalk.llm.web_archives import read_pages, write_pages
from kinwalk.sources.scratch import make_unique_path
from kinwalk.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. False for null IDs."""
    return expr(f"crc32(binary(string(doc_id))) % {n_folds} <=> {fold}")


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity classifier on the `labels` table, holding out one of five folds."""
    return ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold(5, 0))
    )


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the 50,000-token vocabulary from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return Tokenizer(
        spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under context tree and unigram models trained on six of seven folds."""
    return score_texts(
        read_table(spark, data_dir, "documents"), training=~in_fold(7, 2)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed, and the number of deleted lines."""
    return delete_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def hamming_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 50th embedding by Hamming distance between sign bits."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_codes(
        sign_codes(embeddings.filter("vec_id % 50 = 0")), sign_codes(embeddings)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-gram matches with benchmark items, and summarize the matched items."""
    index = PhraseIndex.build(read_table(spark, data_dir, "documents"))
    return detect_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and highest containment score. The base columns cover `BASE_PHRASES`."""
    base_template_ids = ", ".join(
        str(TEMPLATES.index(phrase)) for phrase in BASE_PHRASES
    )
    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .selectExpr(
            "*",
            f"filter(matches, match -> match.template IN ({base_template_ids})) AS base",
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(flatten(base.places))) AS n_base",
            "array_min(flatten(base.places)) AS first_word",
            "array_max(flatten(base.places)) AS last_word",
            "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
            "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
            "coalesce(array_max(matches.containment), 0) AS score",
        )
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and hashes of the token IDs and decoded text."""

    def hash_token_ids(ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(row.astype("<u4")).hexdigest()
                for row in iter_token_ids(ids)
            ],
            pa.string(),
        )

    tokenizer = load_default_tokenizer(spark)
    return tokenizer.encode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        expr("bigint(size(ids)) AS n_tokens"),
        arrow_udf(hash_token_ids, "string")("ids").alias("ids_sha256"),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels of `held_out` documents are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    score = train_toxicity_model(spark, docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", in_fold(5, 0).alias("held_out"), score.alias("score")
    )
    return scored.selectExpr("*", "int(score >= 0.5) AS predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language. The `held_out` documents are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(~in_fold(5, 0))).predict(docs)
    return predictions.select(
        "doc_id", in_fold(5, 0).alias("held_out"), "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `pages` as WARC archives to `output_dir` (default: a new shared directory) and list their records."""
    output_dir = output_dir or make_unique_path(spark, "archives")
    write_pages(read_table(spark, data_dir, "pages"), output_dir)
    return read_pages(spark, output_dir).selectExpr(
        "page_id",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "refers_to",
    )
