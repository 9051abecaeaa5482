"""Exact pair weights for a forest whose subtrees are too wide to enumerate all leaf pairs.

A pair's weight is the sum of the gains of all tree nodes that its two paths share. A node is *wide*
if it has many descendant leaves, and a leaf's *signature* lists the wide nodes on its paths.

- A leaf shares a narrow node with only a few others. Those pairs are enumerated, and the two signatures
  supply the wide-node contribution to their weight.
- For any other pair, the signatures alone determine the weight. Leaves with identical signatures are
  interchangeable, so only a few representatives are needed. Those that share roots in multiple trees are
  joined on a common wide node and compared in bounded-size tiles, each of which emits only a summary.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kinwalk.functions.paths import meeting_depth_sql
from kinwalk.functions.signature_tiles import LINK_SCHEMA, links_in_tile, summarise_runs
from kinwalk.functions.weights import Weights
from kinwalk.operators import skew
from kinwalk.operators.forest import TREE_NODE, Forest, ancestor_paths, filter_by_leaves
from kinwalk.sources.scratch import StagedTable, stage

# A node with more leaves than this is wide.
NARROW_NODE = 64
SOURCES_PER_TILE = 8192
TARGETS_PER_TILE = 32768
SIGNATURES_PER_RUN = 10_000
RUNS_PER_TASK = 50
COMPARISONS_PER_TASK = 250_000_000
# Approximate cost of shuffling one signature to a tile, measured in comparisons.
SHIPPING_COST = 2000

IN_SEVERAL_TREES = "array_min(trees) < array_max(trees)"


class WideNodes:
    """Tree nodes with more than `max(NARROW_NODE, min_width)` descendant leaves in `targets`.

    - `visits`: `(leaf, tree, code, width, credit)` per wide node on a leaf's path. `credit` is the weight of a
      first meeting at that node. `code` is a unique node id that also encodes its depth and whether it is a root.
    - `signatures`: one row per leaf with a wide node, holding its `signature` (node codes, with their `trees`),
      signature hash (`twins`), maximum credit (`best`) and the signature's total gain (`reach`).
    """

    def __init__(
        self,
        forest: Forest,
        weights: Weights,
        targets: DataFrame | None = None,
        min_width: int = 0,
    ):
        self._forest = forest
        self._weights = weights
        self._targets = targets
        depths = range(1, forest.max_depth + 1)
        self._gains = [
            weights.gain(depth, is_root)
            for depth in depths
            for is_root in (False, True)
        ]
        self._gain_array = (
            np.array(self._gains, np.int32)
            if weights.highest < 2**31
            else weights.array(self._gains)
        )
        code_sql = f"monotonically_increasing_id() * {len(self._gains)} + 2 * (depth - 1) + int(is_root)"
        wide_nodes = stage(
            ancestor_paths(forest, targets)
            .groupBy(*TREE_NODE, "is_root")
            .count()
            .filter(f"count > {max(NARROW_NODE, min_width)}")
            .selectExpr(*TREE_NODE, f"{code_sql} AS code", "count AS width")
        )
        self.visits = stage(
            forest.paths.selectExpr(
                "tree",
                "leaf",
                "size(path) AS height",
                "posexplode(path) AS (below, node)",
            )
            .selectExpr("*", "below + 1 AS depth")
            .join(wide_nodes, TREE_NODE)
            .selectExpr(
                "leaf",
                "tree",
                "code",
                "width",
                f"{weights.credit('depth', 'height')} AS credit",
            )
        )
        self.signatures = stage(
            self.visits.groupBy("leaf")
            .agg(
                expr("sort_array(collect_list(struct(tree, code))) AS nodes"),
                expr("max(credit) AS best"),
            )
            .selectExpr(
                "leaf", "best", "nodes.code AS signature", "nodes.tree AS trees"
            )
            .selectExpr(
                "*",
                "sha2(to_json(signature), 256) AS twins",
                f"{self._total_gain('signature')} AS reach",
            )
        )

    def narrow_pairs(self, sources: DataFrame) -> DataFrame:
        """Return `(src, dst, weight)` for each pair that shares a narrow node. The weight includes wide nodes."""
        sides = (
            self._below_narrow_nodes(sources, "src"),
            self._below_narrow_nodes(self._targets, "dst"),
        )
        pairing = skew.Pairing(*sides, ["top", "tree", "top_depth"], ("src", "dst"))
        credit, wide_credit = (
            self._weights.credit(depth, "size(src_path)")
            for depth in ("depth", "top_depth + 1")
        )
        wide_weight = self._total_gain("array_intersect(src_signature, dst_signature)")
        return (
            pairing.rows()
            .selectExpr(
                "*",
                f"{meeting_depth_sql('src_path', 'dst_path', self._forest.max_depth)} AS depth",
            )
            .selectExpr(
                "src",
                "dst",
                f"{credit} - {wide_credit} AS narrow",
                f"{wide_weight} AS wide",
            )
            .repartition(pairing.n_tasks, "src")
            .groupBy("src", "dst")
            .agg(expr("sum(narrow) + max(wide) AS weight"))
        )

    def compare(
        self, sources: DataFrame, targets: DataFrame, tile_func: Callable, schema: str
    ) -> DataFrame:
        """Apply `tile_func(sources, targets, gains)` to tiles of two sets of signatures.

        Every pair that shares roots in multiple trees and meets the source's minimum weight (`floor`) appears in
        at least one tile. Candidates are pruned by prefix filtering: a source's widest nodes are skipped while their
        cumulative gain is below that minimum, since they cannot produce a qualifying pair on their own. The source
        is joined only on its highest remaining node in each tree.
        """
        signature_cols = ["leaf", "signature", "trees"]
        sources = StagedTable(
            sources.filter(IN_SEVERAL_TREES).select(*signature_cols, "floor")
        )
        level = f"code % {len(self._gains)}"
        cumulative_gain = f"sum({self._gain('code')}) OVER (PARTITION BY leaf ORDER BY width DESC, {level} DESC, code)"
        probes = stage(
            self.visits.join(sources.rows.select("leaf", "floor"), "leaf")
            .withColumn("so_far", expr(cumulative_gain))
            .filter("so_far >= floor")
            .groupBy("leaf", "tree")
            .agg(expr(f"max_by(code, {level}) AS code"))
            .join(sources.rows, "leaf")
            .select("code", *signature_cols)
        )
        matches = self.visits.join(
            skew.prepare_for_skew_join(probes.select("code").distinct(), "code"),
            "code",
            "left_semi",
        )
        matches = stage(
            matches.join(targets.filter(IN_SEVERAL_TREES), "leaf").select(
                "code", *signature_cols
            )
        )
        pairing = skew.Pairing(probes, matches, ["code"], ("leaf", "leaf"))
        cost = pairing.n_pairs + SHIPPING_COST * (pairing.n_left + pairing.n_right)
        n_source_splits = skew.get_task_count(
            sources.rows, sources.count, SOURCES_PER_TILE
        )
        left, right, keys = pairing.tiles(
            max(math.ceil(sources.count / n_source_splits), 1), TARGETS_PER_TILE
        )
        # Tiles are hash-partitioned, so over-partition to make it unlikely that two large tiles share a task.
        n_tasks = 4 * skew.get_task_count(left, cost, COMPARISONS_PER_TASK)
        left, right = (
            side.repartition(n_tasks, *keys).groupBy(*keys) for side in (left, right)
        )
        gains = self._gain_array
        return left.cogroup(right).applyInArrow(
            lambda src_rows, dst_rows: tile_func(src_rows, dst_rows, gains), schema
        )

    def compare_nearby(
        self, sources: DataFrame, targets: DataFrame, tile_func: Callable, schema: str
    ) -> DataFrame:
        """Like `compare`, but only within short runs of signatures, sorted by tree and then from the root down."""
        node_key = (
            f"(tree, code) -> struct(tree, -(code % {len(self._gains)}) AS level, code)"
        )
        sort_key = f"sort_array(zip_with(trees, signature, {node_key})).code AS key"
        combined = sources.selectExpr("leaf", "signature", "trees", "true AS is_source")
        combined = combined.union(
            targets.selectExpr("leaf", "signature", "trees", "false")
        )
        combined = StagedTable(
            combined.filter(IN_SEVERAL_TREES).selectExpr("*", sort_key)
        )
        n_runs = math.ceil(combined.count / SIGNATURES_PER_RUN)
        n_tasks = min(n_runs, skew.get_task_count(combined.rows, n_runs, RUNS_PER_TASK))
        # Range boundaries come from a sample, so partition on a key prefix to keep that sample small.
        sorted_df = combined.rows.repartitionByRange(
            n_tasks, F.slice("key", 1, 32), "leaf"
        ).sortWithinPartitions("key")
        return sorted_df.drop("key").mapInArrow(
            partial(summarise_runs, tile_func, self._gain_array, SIGNATURES_PER_RUN),
            schema,
        )

    def at_least_wide_weight(self, pairs: DataFrame) -> DataFrame:
        """Return `(src, dst, weight)` with the greater of each pair's current weight and its signature-only weight."""
        for side in ("src", "dst"):
            pairs = pairs.join(
                self.signatures.selectExpr(
                    f"leaf AS {side}", f"signature AS of_{side}"
                ),
                side,
                "left",
            )
        wide_weight = self._total_gain("array_intersect(of_src, of_dst)")
        return pairs.selectExpr(
            "src", "dst", f"greatest(weight, {wide_weight}) AS weight"
        )

    def strong_links(self, sources: DataFrame, min_weight: int) -> DataFrame:
        """Return edges `(src, dst)` connecting each source to all leaves with a pair weight of at least `min_weight`.

        The edges connect only leaves that such pairs connect transitively, but are far fewer than the pairs. When
        all leaves under a node, or with the same signature, form a clique at that weight, each links to the lowest id.
        """
        eligible = self.signatures.filter(f"reach >= {min_weight}")
        cliques = self.visits.filter(f"credit >= {min_weight}").selectExpr(
            "string(code) AS clique", "leaf AS src"
        )
        cliques = cliques.union(eligible.select("twins", "leaf"))
        min_ids = cliques.groupBy("clique").agg(expr("min(src) AS dst"))
        deduped = skew.top_n_per_group(eligible, ["twins"], "leaf", 1).selectExpr(
            "*", f"{min_weight} AS floor"
        )
        return (
            self.narrow_pairs(sources)
            .filter(f"weight >= {min_weight}")
            .select("src", "dst")
            .union(
                cliques.join(
                    skew.prepare_for_skew_join(min_ids, "clique"), "clique"
                ).select("src", "dst")
            )
            .union(
                self.compare(
                    deduped,
                    deduped,
                    partial(links_in_tile, min_weight=min_weight),
                    LINK_SCHEMA,
                )
            )
        )

    def _gain(self, code: str) -> str:
        return self._weights.lookup(self._gains, f"{code} % {len(self._gains)}")

    def _total_gain(self, codes: str) -> str:
        zero = f"cast(0 AS {self._weights.sql_type})"
        return f"coalesce(aggregate({codes}, {zero}, (total, code) -> total + {self._gain('code')}), 0)"

    def _below_narrow_nodes(self, leaves: DataFrame | None, side: str) -> DataFrame:
        """Return each path keyed by its highest narrow node, with the leaf's signature."""
        n_wide = "greatest(size(filter(trees, wide_in -> wide_in = tree)), 0)"
        return (
            filter_by_leaves(self._forest.paths, leaves)
            .join(self.signatures, "leaf", "left")
            .selectExpr("*", f"size(path) - {n_wide} AS top_depth")
            .filter("top_depth > 0")
            .selectExpr(
                "get(path, top_depth - 1) AS top",
                "tree",
                "top_depth",
                f"leaf AS {side}",
                f"path AS {side}_path",
                f"signature AS {side}_signature",
            )
        )
