"""Count terms in a corpus and sum per-term values for each text, scaling to any vocabulary size."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, monotonically_increasing_id

from kinwalk.llm import batches
from kinwalk.sources.scratch import stage

# Limits for the broadcast lookup table of the most frequent terms: number of terms, and bytes per term.
COMMON_TERMS = 1 << 18
COMMON_TERM_BYTES = 64
_SLICE_BYTES = 4 << 20


class TermKind(NamedTuple):
    """A named tokenizer and the SQL type of the terms it produces."""

    name: str
    sql_type: str
    cut: Callable[[pa.Array], batches.Terms]


def count_terms(texts: DataFrame, kind: TermKind) -> DataFrame:
    """Return `(term, n_all, n_training)`: term counts over all of `texts(text, training)` and its training rows."""
    schema = f"term {kind.sql_type}, n_all bigint, n_training bigint"
    partial_counts = batches.map_slices(
        texts.select("text", "training"),
        partial(_count_batch_terms, kind),
        schema,
        _SLICE_BYTES,
    )
    return stage(
        partial_counts.groupBy("term").agg(
            expr("sum(n_all) AS n_all"), expr("sum(n_training) AS n_training")
        )
    )


def sum_over_terms(
    texts: DataFrame, term_tables: dict[TermKind, DataFrame]
) -> DataFrame:
    """Return `doc_id`, `training` and one `(n_terms, n_known, total)` struct per term kind for each row of `texts`.

    Each table must be the materialized `count_terms` result for these texts, plus a `value` column. `total` sums
    `value`, and a term is known if it occurs in the training rows. Common terms use a broadcast lookup during the
    scan. Only the remaining terms are joined, which keeps hot keys out of the join.
    """
    common = {kind.name: _common(table) for kind, table in term_tables.items()}
    columns_ddl = ", ".join(
        f"{kind.name} struct<n_terms: bigint, n_known: bigint, total: double>, rare_{kind.name} array<{kind.sql_type}>"
        for kind in term_tables
    )
    lookup_fn = partial(
        _look_up_terms,
        list(term_tables),
        texts.sparkSession.sparkContext.broadcast(common),
    )
    partial_sums = batches.map_slices(
        texts,
        lookup_fn,
        f"doc_id bigint, training boolean, {columns_ddl}",
        _SLICE_BYTES,
    )
    partial_sums = stage(
        partial_sums.withColumn("row_id", monotonically_increasing_id())
    )

    sums = partial_sums
    for name, table in ((kind.name, table) for kind, table in term_tables.items()):
        rare_sums = (
            partial_sums.selectExpr("row_id", f"explode(rare_{name}) AS term")
            .join(table, "term")
            .groupBy("row_id")
            .agg(
                expr("count_if(n_training > 0) AS more_known"),
                expr("sum(value) AS more"),
            )
        )
        combined_sql = f"""struct({name}.n_terms, {name}.n_known + coalesce(more_known, 0) AS n_known,
            {name}.total + coalesce(more, 0) AS total)"""
        sums = (
            sums.join(rare_sums, "row_id", "left")
            .withColumn(name, expr(combined_sql))
            .drop("more_known", "more")
        )
    return sums.select("doc_id", "training", *common)


def _common(term_table: DataFrame) -> pa.Table:
    """Collect the most frequent terms. A count histogram sets the cutoff, so only those terms reach the driver."""
    short_terms = term_table.filter(
        f"octet_length(string(term)) <= {COMMON_TERM_BYTES}"
    )
    short_terms = short_terms.selectExpr("*", "int(8 * log2(n_all)) AS level")
    histogram = short_terms.groupBy("level").count().orderBy(desc("level")).collect()
    cutoff_idx = np.searchsorted(
        np.cumsum([count for _, count in histogram]), COMMON_TERMS, "right"
    )
    top_terms = (
        short_terms.filter(f"level > {histogram[cutoff_idx].level}")
        if cutoff_idx < len(histogram)
        else short_terms
    )
    return (
        top_terms.selectExpr("term", "n_training > 0 AS known", "value")
        .toArrow()
        .combine_chunks()
    )


def _count_batch_terms(kind: TermKind, batch: pa.RecordBatch) -> batches.Columns:
    terms = kind.cut(batch["text"])
    encoded = terms.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_codes = len(encoded.dictionary)
    held_out = np.repeat(
        ~batch["training"].to_numpy(zero_copy_only=False), np.diff(terms.offsets)
    )
    n_all = np.bincount(codes, minlength=n_codes)
    return (
        encoded.dictionary,
        n_all,
        n_all - np.bincount(codes[held_out], minlength=n_codes),
    )


def _look_up_terms(
    kinds: list[TermKind], common: Broadcast, batch: pa.RecordBatch
) -> batches.Columns:
    columns = [batch["doc_id"], batch["training"]]
    for kind in kinds:
        lookup, (terms, offsets) = common.value[kind.name], kind.cut(batch["text"])
        lookup_idx = (
            pc.index_in(terms, lookup["term"]).fill_null(lookup.num_rows).to_numpy()
        )
        has_terms = np.diff(offsets) > 0
        totals = np.zeros(batch.num_rows)
        totals[has_terms] = np.add.reduceat(
            np.append(lookup["value"].to_numpy(), 0)[lookup_idx],
            offsets[:-1][has_terms],
        )
        unknown_idx = np.flatnonzero(
            ~np.append(lookup["known"].to_numpy(), False)[lookup_idx]
        )
        n_known = np.diff(offsets - np.searchsorted(unknown_idx, offsets))
        rare_idx = np.flatnonzero(lookup_idx == lookup.num_rows)
        columns.append(
            pa.StructArray.from_arrays(
                [np.diff(offsets), n_known, totals], ["n_terms", "n_known", "total"]
            )
        )
        columns.append(
            batches.to_list_array(
                np.searchsorted(rare_idx, offsets), terms.take(rare_idx)
            )
        )
    return columns
