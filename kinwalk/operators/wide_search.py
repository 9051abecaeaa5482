"""Top-k neighbors for leaves under roots that are too wide to scan.

Using the terminology of `wide_nodes`, every candidate neighbor of a leaf falls into one of three cases.

1. It shares a narrow node with the leaf. There are few of these, and all are scored.
2. It shares wide nodes in one tree only. All candidates under a node get the same weight from it and
   ties are broken by ascending id, so only the node's k + 1 smallest ids can be in the top k.
3. It shares wide nodes in multiple trees. This matters only for leaves whose current k-th weight is at most
   their signature's total gain, and only the k + 1 smallest ids per distinct signature can be in the top k.

Only case 3 can take more than linear time. A linear pass over the sorted signatures first finds good
candidates for it. The k-th weight is then a strong lower bound that prunes the remaining search.

That search is the threshold algorithm, run for all sources at once. The leaves of the wide nodes are read in id
order, in ranges of increasing size, and each is scored across all trees. An unread leaf cannot exceed the source's
upper bound (`reach`) and loses any tie, so a source terminates early once its k-th entry reaches that bound.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kinwalk.functions.signature_tiles import BEST_SCHEMA, best_in_tile
from kinwalk.functions.weights import Weights
from kinwalk.operators import skew
from kinwalk.operators.forest import Forest, filter_by_leaves
from kinwalk.operators.wide_nodes import IN_SEVERAL_TREES, WideNodes
from kinwalk.sources.scratch import StagedTable, stage

LONGEST_ARRAY = 2**30
FIRST_STRETCH = 32_768
GROWTH = 4


class WideSearch:
    """A top-`k` search over the leaves in `targets` (column `node`; None for all leaves).

    The search is exact when `tolerance` is 0. Otherwise a source stops within that fraction of its threshold, and
    every entry scores at least `1 - tolerance` times the entry at the same rank in the exact result.
    `n_searching` records the number of active sources for each target range that was read.
    """

    def __init__(
        self,
        forest: Forest,
        weights: Weights,
        k: int,
        targets: DataFrame | None,
        tolerance: float = 0.0,
    ):
        self._weights = weights
        self._targets = targets
        self._tolerance = tolerance
        self._k = min(k, LONGEST_ARRAY)
        self._wide = WideNodes(forest, weights, targets, min_width=k)
        self.n_searching: list[int] = []

    def partners(self, sources: DataFrame) -> DataFrame:
        """Return one `(src, partners)` row per source, with its `(dst, weight, score)` entries in rank order."""
        narrow_top_k = self._rank(self._wide.narrow_pairs(sources))
        top_k = stage(self._merge(narrow_top_k, self._smallest_below(sources)))
        active = StagedTable(self._unsettled(top_k))
        if active.count:
            eligible = filter_by_leaves(self._wide.signatures, self._targets).filter(
                IN_SEVERAL_TREES
            )
            targets = StagedTable(
                skew.top_n_per_group(eligible, ["twins"], "leaf", self._k + 1).drop(
                    "rank"
                )
            )
            top_k = self._merge(
                top_k,
                self._far_partners(
                    active.rows, targets.rows, self._wide.compare_nearby
                ),
            )
            # A candidate scored on a single tree (case 2) may have a higher weight across all trees.
            top_k = self._settle(
                stage(self._rank(self._wide.at_least_wide_weight(top_k))), targets
            )

        neighbor_sql = (
            f"struct(dst, weight, {self._weights.score('weight')} AS score) AS partner"
        )
        sorted_sql = f"sort_array(collect_list(if(dst IS NULL, NULL, struct(rank, {neighbor_sql}))))"
        neighbors = sources.selectExpr("node AS src").join(top_k, "src", "left")
        return neighbors.groupBy("src").agg(expr(f"{sorted_sql}.partner AS partners"))

    def _rank(self, pairs: DataFrame) -> DataFrame:
        if not self._weights.scoring.pairs_with_self:
            pairs = pairs.filter("src <> dst")
        return skew.top_n_per_group(pairs, ["src"], "weight DESC, dst", self._k)

    def _merge(self, ranked: DataFrame, candidates: DataFrame) -> DataFrame:
        """Merge in candidates and re-rank. Weights are lower bounds, so duplicate pairs keep the maximum."""
        combined = ranked.drop("rank").unionByName(candidates).repartition("src")
        return self._rank(
            combined.groupBy("src", "dst").agg(expr("max(weight) AS weight"))
        )

    def _smallest_below(self, sources: DataFrame) -> DataFrame:
        """Return the smallest ids under each source's highest-credit wide nodes, enough to fill its top-k list."""
        target_visits = filter_by_leaves(self._wide.visits, self._targets).select(
            "code", "leaf"
        )
        smallest_ids = skew.top_n_per_group(
            target_visits, ["code"], "leaf", self._k + 1
        )
        ids_by_node = smallest_ids.groupBy("code").agg(
            expr("collect_list(leaf) AS heads")
        )
        return (
            filter_by_leaves(self._wide.visits, sources)
            .join(
                self._wide.signatures.selectExpr("leaf", "best AS credit"),
                ["leaf", "credit"],
                "left_semi",
            )
            .join(skew.prepare_for_skew_join(ids_by_node, "code"), "code")
            .groupBy("leaf", "credit")
            .agg(
                expr(
                    "sort_array(array_distinct(flatten(collect_list(heads)))) AS heads"
                )
            )
            .selectExpr(
                "leaf AS src",
                f"explode(slice(heads, 1, {self._k + 1})) AS dst",
                "credit AS weight",
            )
        )

    def _settle(self, top_k: DataFrame, targets: StagedTable) -> DataFrame:
        """Refine the top-k lists one range of `targets` at a time. Finalized lists are not reshuffled or rewritten."""
        finalized = []
        for first_id, target_range in _iter_target_ranges(targets):
            active = StagedTable(self._unsettled(top_k, first_id))
            if not active.count:
                break
            self.n_searching.append(active.count)
            active_ids = active.rows.selectExpr("leaf AS src")
            finalized.append(top_k.join(active_ids, "src", "left_anti"))
            candidates = self._far_partners(
                active.rows, target_range, self._wide.compare
            )
            top_k = stage(
                self._merge(top_k.join(active_ids, "src", "left_semi"), candidates)
            )
        return reduce(DataFrame.unionByName, finalized, top_k)

    def _unsettled(self, top_k: DataFrame, first_id: str = "") -> DataFrame:
        """Return the signatures of sources whose top k could be improved by a case 3 candidate with id >= `first_id`.

        `floor` is the minimum weight such a candidate needs.
        """
        kth_entries = top_k.filter(f"rank = {self._k}").select(
            expr("src AS leaf"),
            expr("weight AS lowest"),
            (col("dst") < first_id).cast("int").alias("wins_ties"),
        )
        scaled_weight = f"try_cast(double(lowest) * {(1 - 1e-12) / (1 - self._tolerance)!r}D AS {self._weights.sql_type})"
        thresholds = kth_entries.selectExpr(
            "leaf", f"greatest(lowest + wins_ties, {scaled_weight}) AS floor"
        )
        return (
            self._wide.signatures.filter(IN_SEVERAL_TREES)
            .join(thresholds, "leaf")
            .filter("floor <= reach")
        )

    def _far_partners(
        self, active: DataFrame, targets: DataFrame, compare: Callable[..., DataFrame]
    ) -> DataFrame:
        n_best = self._k + 1
        min_threshold_source = expr(
            "min(struct(floor, leaf, signature, trees)) AS stand_in"
        )
        signature_groups = active.groupBy("twins").agg(
            min_threshold_source, expr("count(1) AS n_members")
        )
        deduped = stage(signature_groups.select("twins", "n_members", "stand_in.*"))
        schema = BEST_SCHEMA.format(self._weights.sql_type)
        pairs = compare(
            deduped,
            targets,
            partial(best_in_tile, n_best=n_best, tolerance=self._tolerance),
            schema,
        )
        top_pairs = skew.top_n_per_group(
            pairs.repartition("src").distinct(), ["src"], "weight DESC, dst", n_best
        )
        lists = top_pairs.groupBy("src").agg(
            expr("collect_list(struct(dst, weight)) AS offers")
        )
        group_lists = (
            lists.hint("merge")
            .join(deduped.selectExpr("leaf AS src", "twins", "n_members"), "src")
            .drop("src")
        )
        return skew.salted_join_totals(active, group_lists, "twins", "leaf").selectExpr(
            "leaf AS src", "inline(offers)"
        )


def _iter_target_ranges(targets: StagedTable) -> Iterator[tuple[str, DataFrame]]:
    """Yield the targets in id ranges of increasing size, each with an inclusive lower bound on its ids."""
    if targets.count <= FIRST_STRETCH:
        yield "", targets.rows
        return
    bounds = [0, FIRST_STRETCH]
    while bounds[-1] < targets.count:
        bounds.append(bounds[-1] * GROWTH)
    indexed = stage(skew.add_row_index(targets.rows, "leaf", "place"))
    first_ids = dict(
        indexed.filter(col("place").isin(bounds)).select("place", "leaf").collect()
    )
    for start, end in pairwise(bounds):
        yield first_ids[start], indexed.filter(f"place >= {start} AND place < {end}")
