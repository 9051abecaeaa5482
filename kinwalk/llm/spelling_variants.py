"""Group the words in a corpus with much more frequent spellings at edit distance 1.

The vocabulary is too large for one sorted list, so it is blocked into candidate lists by edit position. If two
neighbours first differ within a *span* of characters, they share the prefix before it and the suffix after it.
Words with the same prefix and suffix form a list, and only the characters inside the span are compared (see
`sorted_scan`). The initial spans are the two halves of a word. Oversized lists have their span bisected again,
so a very common prefix or suffix does not cause task skew. Each pair of neighbours is counted in exactly one
list, and tasks emit only each word's neighbour count and most frequent neighbour.
"""

from __future__ import annotations

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    regexp_extract_all,
    translate,
    when,
)

from kinwalk.llm import batches
from kinwalk.llm.sorted_scan import SortedLists
from kinwalk.operators.skew import salted_join_totals, get_task_count
from kinwalk.sources.scratch import StagedTable, materialize_and_clean_up, stage

# Regex character class: A-Z, a-z and the upper range of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
# A word's weight is its length plus a fixed overhead. Lists over the limit are split; scans run one shard at a time.
LIST_WEIGHT = 500_000
SHARD_WEIGHT = 2_000_000
_WEIGHT = "length(word) + 16"
_SHARDS_PER_TASK = 4
_PARTNERS = "word string, n_near bigint, partner_n bigint, partner string"


def extract_words(text: Column | str, min_length: int = 1) -> Column:
    """Extract maximal runs of at least `min_length` `LETTERS`, lowercasing only A-Z. Null text returns null."""
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(
        lowercased, lit(f"[{LETTERS}]{{{max(min_length, 1)},}}+"), 0
    )


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Return `(word, n)` for words that occur at least `min_count` times across the full texts of `docs`.

    Words come from `extract_words`. Null and empty texts contribute none, and duplicate rows are all counted.
    """
    words = docs.select(
        explode(extract_words(col("text").cast("string"), min_length)).alias("word")
    )
    return (
        words.groupBy("word").agg(expr("count(1) AS n")).filter(col("n") >= min_count)
    )


def group_variants(words: DataFrame, dominance: float = 2) -> DataFrame:
    """Return `(word, form, root, n, n_near, form_n)` for each word in a `(word, n)` vocabulary.

    `n_near` counts a word's neighbours: words that differ by one inserted, deleted or substituted code point.
    `form` is the most frequent neighbour (ties go to the first in code-point order) if it is at least `dominance`
    times as frequent as the word; otherwise `form` and `form_n` are null. `root` is the end of the `form` chain.

    Counts for duplicate words are summed. Rows without a word or a positive count are dropped, and empty
    input returns an empty result. There is no limit on word length.
    """
    if dominance <= 1:
        raise ValueError("dominance must exceed 1, or forms could lead in a circle")
    valid_words = words.selectExpr("string(word) AS word", "bigint(n) AS n").filter(
        "word <> '' AND n > 0"
    )
    return materialize_and_clean_up(
        lambda: _build_variant_groups(
            valid_words.groupBy("word").agg(expr("sum(n) AS n")), dominance
        )
    )


def _build_variant_groups(words: DataFrame, dominance: float) -> DataFrame:
    vocabulary = StagedTable(words, weight=f"coalesce(sum({_WEIGHT}), 0)")
    best_neighbours = (
        _find_near_words(vocabulary)
        .groupBy("word")
        .agg(
            expr("sum(n_near) AS n_near"),
            expr("min(struct(-partner_n AS rank, partner)) AS best"),
        )
    )
    is_variant = -col("best.rank") >= col("n") * dominance
    forms = stage(
        vocabulary.rows.join(best_neighbours, "word", "left").select(
            "word",
            when(is_variant, col("best.partner")).alias("form"),
            "n",
            expr("coalesce(n_near, 0) AS n_near"),
            when(is_variant, -col("best.rank")).alias("form_n"),
        )
    )
    roots = _resolve_roots(
        forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    )
    return forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _find_near_words(vocabulary: StagedTable) -> DataFrame:
    """Return each word's neighbour count and most frequent neighbour, per candidate list in which it has any."""
    entries, total_weight = _build_candidate_lists(vocabulary)
    n_tasks = get_task_count(entries, total_weight, SHARD_WEIGHT * _SHARDS_PER_TASK)
    n_shards = n_tasks * max(math.ceil(total_weight / SHARD_WEIGHT / n_tasks), 1)
    entries = entries.selectExpr(
        f"int(pmod(xxhash64(list), {n_shards})) AS shard",
        "list",
        "substr(word, low + 1, high - low + length(word) - size) AS inside",
        "length(word) = size AS asks",
        "high = size AS at_end",
        "word",
        "n",
    )
    return (
        entries.repartitionById(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(_scan_shard, _PARTNERS)
    )


def _build_candidate_lists(vocabulary: StagedTable) -> tuple[DataFrame, int]:
    """Assign words to candidate lists of bounded weight, and return the entries and their total weight.

    A list covers pairs whose shorter word has length `size` and whose first difference is in the span
    `[low, high)`. Appending a character to a word counts as a difference at the word's last position.
    """
    words_by_size = vocabulary.rows.selectExpr(
        "*", "explode(array(length(word), length(word) - 1)) AS size"
    )
    entries = _bisect_lists(words_by_size.selectExpr("*", "0 AS low", "size AS high"))
    finished_entries = []
    total_weight = 4 * vocabulary.measures["weight"]
    while True:
        # Lists with a single-character span are already bounded by the alphabet size.
        list_stats = entries.filter("high - low > 1").groupBy("list")
        list_stats = list_stats.agg(
            expr("count(1) AS n_members"), expr(f"sum({_WEIGHT}) AS weight")
        )
        oversized = StagedTable(
            list_stats.filter(f"n_members > 1 AND weight > {LIST_WEIGHT}"),
            total="sum(weight)",
        )
        if not oversized.count:
            return reduce(DataFrame.union, finished_entries, entries), total_weight
        flagged = stage(
            salted_join_totals(entries, oversized.rows, "list", "word", "left")
        )
        finished_entries.append(
            flagged.filter("weight IS NULL").select(entries.columns)
        )
        entries = _bisect_lists(flagged.filter("weight IS NOT NULL"))
        total_weight = total_weight + oversized.measures["total"]


def _bisect_lists(entries: DataFrame) -> DataFrame:
    midpoint_sql = "int((low + high) DIV 2)"
    halves = entries.selectExpr(
        "word",
        "n",
        "size",
        f"stack(2, low, {midpoint_sql}, {midpoint_sql}, high) AS (low, high)",
    )
    affixes_sql = "left(word, low) || right(word, size - high)"
    return halves.filter("low < high").selectExpr(
        "*", f"concat_ws(' ', size, low, high, {affixes_sql}) AS list"
    )


def _scan_shard(shard: pa.Table) -> pa.Table:
    entries = (
        shard.sort_by([("list", "ascending"), ("inside", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    is_query, at_end = (
        entries[name].to_numpy(zero_copy_only=False) for name in ("asks", "at_end")
    )
    list_offsets = batches.run_offsets(
        entries["list"].dictionary_encode().indices.to_numpy()
    )
    query_idx, match_idx, appended, _ = SortedLists(
        entries["inside"], list_offsets
    ).one_edit_from(np.flatnonzero(is_query))

    # Avoid double counting: pairs that match across the whole span belong to the later span where they first differ.
    differs_in_span = ~appended | at_end[query_idx]
    query_idx = query_idx[differs_in_span]
    match_idx = match_idx[differs_in_span]
    # Equal-length pairs are found in both directions. Longer words are not queries, so add their reverse pairs.
    is_longer = ~is_query[match_idx]
    entry_idx = np.append(query_idx, match_idx[is_longer])
    neighbour_idx = np.append(match_idx, query_idx[is_longer])

    frequency_order = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    best_rank = np.full(len(entries), len(entries))
    np.minimum.at(best_rank, entry_idx, np.argsort(frequency_order)[neighbour_idx])
    n_near = np.bincount(entry_idx, minlength=len(entries))
    matched_rows = np.flatnonzero(n_near)
    best_neighbours = entries.take(frequency_order[best_rank[matched_rows]])
    columns = [
        entries["word"].take(matched_rows),
        n_near[matched_rows],
        best_neighbours["n"],
        best_neighbours["word"],
    ]
    return pa.table(columns, names=["word", "n_near", "partner_n", "partner"])


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve `(word, root)` edges to their final roots by pointer jumping, doubling the hops covered each pass."""
    while True:
        next_hops = (
            edges.groupBy("root")
            .agg(expr("count(1) AS n_members"))
            .join(edges.toDF("root", "next"), "root")
        )
        joined = StagedTable(
            salted_join_totals(edges, next_hops, "root", "word", "left"),
            n_moved="count(next)",
        )
        if not joined.measures["n_moved"]:
            return edges
        edges = joined.rows.selectExpr("word", "coalesce(next, root) AS root")
