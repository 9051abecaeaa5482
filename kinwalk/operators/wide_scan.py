"""Exact top-k neighbors for leaves under roots that are too wide to replicate to each of their sources.

Targets are hash-partitioned into bounded-size buckets (`band`), and each tree in a bucket is packed in depth-first
order. Each task loads one bucket and streams one split of the sources (`share`) against it. A source adds its weights
to the leaf ranges under its own nodes, and the task emits only its top `k`. The full pair set is never materialized.

Each source-target meeting costs one array addition and memory is bounded, but runtime is quadratic in the number of
leaves. `wide_search` costs far more per source but prunes candidates. It is the fallback when sources have very many
meetings, or would scan many buckets with only a few meetings in each.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinwalk.functions.leaf_ranges import PACKED_TREE, best_in_band, pack_tree
from kinwalk.functions.weights import Weights
from kinwalk.operators import skew
from kinwalk.operators.forest import Forest, filter_by_leaves
from kinwalk.operators.root_groups import RootGroups
from kinwalk.operators.wide_search import LONGEST_ARRAY

MEETINGS_PER_SOURCE = 4_000_000
PATHS_PER_BAND = 2_000_000
# Above this many buckets, scan only if sources average at least `MEETINGS_PER_BAND` meetings per bucket.
FEW_BANDS = 16
MEETINGS_PER_BAND = 10_000
MEETINGS_PER_TASK = 20_000_000_000


def scan_neighbors(
    forest: Forest,
    weights: Weights,
    k: int,
    groups: RootGroups,
    targets: DataFrame | None,
) -> DataFrame | None:
    """Return one `(src, partners)` row per source in `groups.crowded`, with ranked `(dst, weight, score)` entries.

    `targets` has the column `node`, or is None for all leaves. Returns None if a scan would be too expensive.
    """
    k = min(k, LONGEST_ARRAY)
    target_paths = filter_by_leaves(forest.paths, targets)
    sources = groups.crowded
    n_buckets = max(math.ceil(target_paths.count() / PATHS_PER_BAND), 1)
    avg_meetings = groups.n_wide_meetings / groups.n_crowded
    if avg_meetings > MEETINGS_PER_SOURCE or n_buckets > max(
        FEW_BANDS, avg_meetings / MEETINGS_PER_BAND
    ):
        return None

    n_splits = math.ceil(
        skew.get_task_count(target_paths, groups.n_wide_meetings, MEETINGS_PER_TASK)
        / n_buckets
    )
    packed_trees = (
        target_paths.selectExpr(
            f"int(pmod(xxhash64(leaf), {n_buckets})) AS band", "tree", "leaf", "path"
        )
        .groupBy("band", "tree")
        .applyInArrow(lambda table: pack_tree(table), PACKED_TREE)
        .selectExpr("*", f"explode(sequence(0, {n_splits - 1})) AS share")
    )
    source_paths = (
        skew.spread(filter_by_leaves(forest.paths, sources), "leaf")
        .groupBy("leaf")
        .agg(expr("collect_list(struct(tree, path)) AS ways"))
        .selectExpr(
            "leaf AS src", "ways", f"explode(sequence(0, {n_buckets - 1})) AS band"
        )
        .withColumn("share", expr(f"pmod(hash(src), {n_splits})"))
    )
    depths = range(forest.max_depth + 1)
    credits = weights.array(
        [
            [weights.value(depth, height) if depth else 0 for height in depths]
            for depth in depths
        ]
    )
    candidates = (
        source_paths.unionByName(packed_trees, allowMissingColumns=True)
        .repartitionById(n_buckets * n_splits, expr(f"band * {n_splits} + share"))
        .sortWithinPartitions("src")
        .mapInArrow(
            partial(
                best_in_band,
                credits=credits,
                k=k,
                with_self=weights.scoring.pairs_with_self,
            ),
            f"src string, offers array<struct<dst string, weight {weights.sql_type}>>",
        )
    )
    if n_buckets > 1:
        keyed_sql = "transform(flatten(collect_list(offers)), offer -> struct(-offer.weight AS lack, offer))"
        candidates = candidates.groupBy("src").agg(
            expr(f"slice(sort_array({keyed_sql}), 1, {k}).offer AS offers")
        )
    neighbor_sql = f"struct(offer.dst AS dst, offer.weight AS weight, {weights.score('offer.weight')} AS score)"
    return candidates.selectExpr(
        "src", f"transform(offers, offer -> {neighbor_sql}) AS partners"
    )
