"""Fingerprints for estimating text similarity without retaining the original text.

A fingerprint is a hex-encoded `quartile_digest`: 136 characters regardless of text length. It depends only on
its own text, so it is computed during the scan and is comparable across corpora and runs. Only fingerprints
are stored or shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from kinwalk.llm import batches, quartile_digest
from kinwalk.operators.skew import salted_join_totals

_FINGERPRINT_PATTERN = f"^[0-9a-f]{{{2 * quartile_digest.DIGEST_BYTES}}}$"


def fingerprint(text: Column | str) -> Column:
    """Compute a deterministic fingerprint of the full text. Null is treated as the empty string."""
    return arrow_udf(_compute_fingerprints, "string")(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return a symmetric similarity from 0 (unrelated) to 1 (equal), or null for a null or malformed fingerprint."""
    return arrow_udf(_compute_similarities, "double")(left, right)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `(doc_id, fingerprint)` for each row of `docs`, including duplicate rows and null ids.

    Very long texts are hashed in chunks, so they need no more memory than one copy of the text.
    """
    batches.limit_arrow_batch_size(docs.sparkSession)
    return batches.select_texts(docs).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def compare_versions(df: DataFrame, *versions: str) -> DataFrame:
    """Compare each row's `text` with the columns named in `versions`, without a shuffle.

    The text columns are replaced by `fingerprint` and, for each version, `<version>_fingerprint` and the similarity
    `near_<version>`. Existing columns with those names are overwritten and the rest are preserved. Null text is
    treated as empty, and empty input gives an empty result.
    """
    batches.limit_arrow_batch_size(df.sparkSession)
    comparisons = arrow_udf(
        _compare_texts, "array<struct<fingerprint: string, likeness: double>>"
    )("text", *versions)
    columns = {"fingerprint": comparisons[0].fingerprint}
    columns |= {
        f"{version}_fingerprint": comparisons[i].fingerprint
        for i, version in enumerate(versions, 1)
    }
    columns |= {
        f"near_{version}": comparisons[i].likeness
        for i, version in enumerate(versions, 1)
    }
    return df.withColumns(columns).drop("text", *versions)


def compare_pairs(pairs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Add a `likeness` similarity score to `pairs(doc_id, other_id)` using `fingerprints(doc_id, fingerprint)`.

    The score is null if either id is null or has no fingerprint. An id with several fingerprints uses the smallest.
    An existing `likeness` column is overwritten and the rest are preserved. Joins are salted to handle skewed ids.
    """
    lookup = fingerprints.groupBy(expr("bigint(doc_id) AS id")).agg(
        expr("min(fingerprint) AS found")
    )
    df = pairs.selectExpr("struct(*) AS row")
    for id_column in ("doc_id", "other_id"):
        key_counts = pairs.groupBy(
            expr(f"struct(bigint({id_column}) AS id) AS key")
        ).agg(expr("count(1) AS n_members"))
        totals = key_counts.join(lookup, expr("key.id = id"), "left").selectExpr(
            "key", "n_members", f"found AS of_{id_column}"
        )
        keyed = df.selectExpr("*", f"struct(bigint(row.{id_column}) AS id) AS key")
        df = salted_join_totals(keyed, totals, "key", "row.doc_id, row.other_id").drop(
            "key", "n_members"
        )
    df = df.select("row", likeness("of_doc_id", "of_other_id").alias("likeness"))
    return df.select(
        col("row").withField("likeness", col("likeness")).alias("row")
    ).select("row.*")


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            digest.tobytes().hex()
            for digest in quartile_digest.digests(texts.fill_null(""))
        ],
        pa.string(),
    )


def _compare_texts(*texts: pa.Array) -> pa.Array:
    """Return one list per row with each text's fingerprint and its similarity to the row's first text."""
    fingerprints = list(map(_compute_fingerprints, texts))
    n_rows = len(texts[0])
    scores = [_compute_similarities(fingerprints[0], other) for other in fingerprints]
    entries = pa.StructArray.from_arrays(
        [pa.concat_arrays(fingerprints), pa.concat_arrays(scores)],
        ["fingerprint", "likeness"],
    )
    row_major_order = np.arange(len(entries)).reshape(len(texts), n_rows).T.ravel()
    return batches.to_list_array(
        np.arange(n_rows + 1) * len(texts), entries.take(row_major_order)
    )


def _compute_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    is_valid = pc.and_(
        *(
            pc.match_substring_regex(side, _FINGERPRINT_PATTERN)
            for side in (left, right)
        )
    ).fill_null(False)
    decoded = (
        bytes.fromhex("".join(side.filter(is_valid).to_pylist()))
        for side in (left, right)
    )
    digests = (
        np.frombuffer(side, np.uint8).reshape(-1, quartile_digest.DIGEST_BYTES)
        for side in decoded
    )
    scores = pa.array(1 - quartile_digest.digest_distances(*digests))
    return pc.replace_with_mask(pa.nulls(len(left), pa.float64()), is_valid, scores)
