"""Quality, stability and exposure metrics for a forest's neighbor lists."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from kinwalk.functions.weights import Scoring
from kinwalk.operators.forest import Forest
from kinwalk.operators.neighbors import (
    find_top_k_neighbors,
    neighbor_lists,
    top_k_similar,
)
from kinwalk.operators.root_groups import RootGroups
from kinwalk.operators.scores import count_pairs, meetings_of_pairs, build_weights
from kinwalk.operators.tag_sets import with_shared_tags
from kinwalk.session import run_concurrently
from kinwalk.sources.scratch import StagedTable, stage


def explain_neighbors(forest: Forest, album_tags: DataFrame, k: int = 10) -> DataFrame:
    """Explain each top-k pair with its `trees_met`, `min_depth` and current `shared_tags`."""
    ranked = _stage_top_k_with_depths(forest, k)
    pair_cols = ["src", "rank", "dst"]
    evidence_exprs = ("size(depths) AS trees_met", "array_min(depths) AS min_depth")
    top_k = ranked.rows.filter("depths IS NOT NULL").selectExpr(
        *pair_cols, *evidence_exprs
    )
    if ranked.measures["n_unseen"]:
        missing_meetings = meetings_of_pairs(
            forest, ranked.rows.filter("depths IS NULL").select(pair_cols)
        )
        top_k = stage(
            top_k.union(
                missing_meetings.groupBy(pair_cols).agg(
                    expr("int(count(1))"), F.min("depth")
                )
            )
        )
    return with_shared_tags(top_k, stage(album_tags))


def score_standard_errors(forest: Forest, k: int = 10) -> DataFrame:
    """Return the top-k rows with `std_error`, the score's standard error across trees (null for a single tree)."""
    weights, n = build_weights(forest), forest.n_trees
    top_k, meetings = _get_top_k_meetings(forest, k)
    weight_sql = weights.lookup(weights.by_depth, "depth - 1")
    tree_scores = meetings.selectExpr(
        *top_k.columns, f"{weights.raw(weight_sql)} AS value"
    )
    all_equal = f"count(1) = {n} AND min(value) = max(value)"
    sum_sq_dev = f"if({all_equal}, 0D, sum(value * value) - {n} * score * score)"
    return tree_scores.groupBy(*top_k.columns).agg(
        expr(f"sqrt(try_divide({sum_sq_dev}, {n * (n - 1)})) AS std_error")
    )


def _stage_top_k_with_depths(forest: Forest, k: int) -> StagedTable:
    return StagedTable(
        top_k_similar(forest, k, with_depths=True).drop("weight"),
        n_unseen="count_if(depths IS NULL)",
    )


def _get_top_k_meetings(forest: Forest, k: int) -> tuple[DataFrame, DataFrame]:
    """Return the top-k rows, and the same rows exploded to one per meeting with its `depth`.

    The ranking already provides most meeting depths. Paths are fetched and compared only for the remaining pairs.
    """
    ranked = _stage_top_k_with_depths(forest, k)
    top_k = ranked.rows.drop("depths")
    meetings = ranked.rows.selectExpr(*top_k.columns, "explode(depths) AS depth")
    if ranked.measures["n_unseen"]:
        missing_meetings = meetings_of_pairs(
            forest, ranked.rows.filter("depths IS NULL").drop("depths")
        )
        meetings = meetings.union(missing_meetings.select(meetings.columns))
    return top_k, meetings


def compute_list_stability(forest: Forest, k: int = 10) -> DataFrame:
    """Compare each leaf's neighbor lists from the even-numbered and odd-numbered trees.

    Returns `(src, n_even, n_odd, n_common, overlap)`; `overlap` is the Jaccard index, or null if both lists are empty.
    """
    trees = forest.traced().tree_numbers()

    def rank_split(parity: int) -> DataFrame:
        top_k = top_k_similar(
            forest.with_trees([tree for tree in trees if tree % 2 == parity]), k
        )
        return top_k.selectExpr(
            "src", "dst", f"{1 - parity} AS even", f"{parity} AS odd"
        )

    even, odd = run_concurrently(forest.links.sparkSession, rank_split, (0, 1))
    return (
        even.union(odd)
        .union(forest.leaves.selectExpr("node", "NULL", "0", "0"))
        .repartition("src")
        .groupBy("src", "dst")
        .agg(expr("max(even) AS even"), expr("max(odd) AS odd"))
        .groupBy("src")
        .agg(
            expr("int(sum(even)) AS n_even"),
            expr("int(sum(odd)) AS n_odd"),
            expr("int(sum(even * odd)) AS n_common"),
            expr("try_divide(sum(even * odd), count(dst)) AS overlap"),
        )
    )


def run_decay_sweep(
    forest: Forest, decay_percents: Sequence[int] = (60, 80, 90), k: int = 10
) -> DataFrame:
    """Return the top-k rows for each decay factor, given as a percentage."""

    def rank_with_decay(percent: int) -> DataFrame:
        top_k = top_k_similar(forest, k, Scoring(percent / 100))
        return top_k.selectExpr(
            f"{percent} AS decay_percent", "src", "rank", "dst", "score"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            forest.traced().links.sparkSession, rank_with_decay, decay_percents
        ),
    )


def run_budget_sweep(
    forest: Forest,
    tree_counts: Sequence[int] = (2, 5, 10),
    depths: Sequence[int] = (1, 5, 10),
    k: int = 10,
) -> DataFrame:
    """Evaluate the forest when limited to its first `n_trees` trees and to meetings up to `max_depth`.

    For each setting, returns the number of pairs that meet (`n_pairs`), the number of leaves with
    neighbors (`n_covered`), and the `recall` against the full forest's neighbor lists.
    """
    spark = forest.links.sparkSession
    trees = forest.traced().tree_numbers()
    baseline = StagedTable(
        neighbor_lists(forest, k).drop("scores"),
        n_listed="coalesce(sum(size(neighbors)), 0)",
    )
    is_fully_scanned = RootGroups(forest).crowded is None

    def evaluate_setting(setting: tuple[int, int]) -> DataFrame:
        n_trees, max_depth = setting
        subforest = forest.with_trees(trees[:n_trees]).up_to_depth(max_depth)
        n_pairs = (
            "coalesce(sum(n_met), 0)"
            if is_fully_scanned
            else f"{count_pairs(subforest)}L"
        )
        n_hits = "coalesce(sum(size(array_intersect(partners.dst, neighbors))), 0)"
        comparison = (
            find_top_k_neighbors(subforest, k).hint("merge").join(baseline.rows, "src")
        )
        return comparison.selectExpr(
            f"{n_trees} AS n_trees",
            f"{max_depth} AS max_depth",
            f"{n_pairs} AS n_pairs",
            "count_if(size(partners) > 0) AS n_covered",
            f"try_divide({n_hits}, {baseline.measures['n_listed']}) AS recall",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, evaluate_setting, product(tree_counts, depths)),
    )


def compute_precision_recall(
    forest: Forest, judgments: DataFrame, sizes: Sequence[int] = (1, 5, 10, 50)
) -> DataFrame:
    """Precision and recall of the lists at each size `k` against `(album_a, album_b, is_similar)`.

    Verdicts on two different leaves are pooled by strict majority. A pair counts as listed if
    either album has the other among its first `k`.
    """
    leaves = stage(forest.leaves)
    labels = stage(
        judgments.filter("is_similar IS NOT NULL AND album_a <> album_b")
        .groupBy(
            least("album_a", "album_b").alias("a"),
            greatest("album_a", "album_b").alias("b"),
        )
        .agg(expr("2 * count_if(is_similar) > count(1) AS is_similar"))
        .join(leaves.toDF("a"), "a", "left_semi")
        .join(leaves.toDF("b"), "b", "left_semi")
    )
    top_k = top_k_similar(
        forest, max(sizes), sources=labels.selectExpr("explode(array(a, b)) AS node")
    )
    top_k = top_k.selectExpr("least(src, dst) AS a", "greatest(src, dst) AS b", "rank")
    ranked_labels = (
        labels.join(top_k.hint("merge"), ["a", "b"], "left")
        .groupBy("a", "b", "is_similar")
        .agg(expr("min(rank) AS rank"))
    )
    counts_at_k_sql = ", ".join(
        f"struct({k} AS k, count_if(rank <= {k}) AS n_listed, count_if(rank <= {k} AND is_similar) AS n_hits)"
        for k in sizes
    )
    return (
        ranked_labels.selectExpr(
            "count_if(is_similar) AS n_similar", f"array({counts_at_k_sql}) AS counts"
        )
        .selectExpr("n_similar", "inline(counts)")
        .selectExpr(
            "* EXCEPT (n_similar)",
            "try_divide(n_hits, n_listed) AS precision_at_k",
            "try_divide(n_hits, n_similar) AS recall_at_k",
        )
    )


def compute_neighbor_exposure(neighbors: DataFrame, albums: DataFrame) -> DataFrame:
    """Return the outgoing, incoming and mutual neighbor counts and best incoming rank per album in `albums(node)`."""
    both_directions = "stack(2, src, dst, true, NULL, dst, src, false, rank) AS (album, other, lists, shown_at)"
    return (
        neighbors.selectExpr(both_directions)
        .groupBy("album", "other")
        .agg(expr("bool_or(lists) AS lists"), expr("min(shown_at) AS shown_at"))
        .union(albums.selectExpr("node", "NULL", "false", "NULL"))
        .groupBy("album")
        .agg(
            expr("int(count_if(lists)) AS n_listed"),
            expr("count(shown_at) AS n_shown"),
            expr("int(count_if(lists AND shown_at IS NOT NULL)) AS n_mutual"),
            expr("min(shown_at) AS best_rank"),
        )
    )
