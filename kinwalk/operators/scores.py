"""Find where random walks meet and aggregate those meetings into similarity scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinwalk.functions.paths import meeting_depth_sql
from kinwalk.functions.weights import Scoring, Weights
from kinwalk.operators.forest import Forest, filter_by_leaves
from kinwalk.operators.root_groups import RootGroups
from kinwalk.operators.skew import Pairing, prepare_for_skew_join, spread
from kinwalk.sources.scratch import stage

MOST_TREES_TO_COMBINE = 12


def build_weights(forest: Forest, scoring: Scoring = Scoring()) -> Weights:
    return Weights(scoring, forest.n_trees, forest.max_depth)


class Meetings:
    """Generate one row per meeting for the leaves in `sources` (column `node`; None for all).

    Two leaves meet in a tree if and only if they share a root, so joining on the root produces each
    meeting exactly once and no other pairs. Wide roots are split into tiles across tasks.
    """

    def __init__(self, forest: Forest, sources: DataFrame | None = None):
        root_columns = ["tree", "size(path) AS height", "element_at(path, -1) AS root"]
        self._max_depth = forest.max_depth
        self._pairing = Pairing(
            filter_by_leaves(forest.paths, sources).selectExpr(
                *root_columns, "leaf AS src", "path AS src_path"
            ),
            forest.paths.selectExpr(*root_columns, "leaf AS dst", "path AS dst_path"),
            keys=["root", "tree", "height"],
            ids=("src", "dst"),
        )
        self.n_tasks = self._pairing.n_tasks

    def rows(self, with_self: bool = False) -> DataFrame:
        """Return `(tree, src, dst, depth, node, height)`: each pair's meeting point and the height of its root."""
        pairs = self._pairing.rows()
        if not with_self:
            pairs = pairs.filter("src <> dst")
        depth_sql = meeting_depth_sql("src_path", "dst_path", self._max_depth)
        return pairs.selectExpr("*", f"{depth_sql} AS depth").selectExpr(
            "tree", "src", "dst", "depth", "get(src_path, depth - 1) AS node", "height"
        )


def first_meetings(forest: Forest, sources: DataFrame | None = None) -> DataFrame:
    """Return `(tree, src, dst, depth, node)` for each ordered pair of distinct leaves whose paths merge."""
    return Meetings(forest.around(sources), sources).rows().drop("height")


def aggregate_pair_weights(
    forest: Forest,
    weights: Weights,
    sources: DataFrame | None = None,
    min_weight: int = 0,
) -> DataFrame:
    """Return `(src, dst, weight, trees_met)` for every pair whose total weight is at least `min_weight`."""
    forest = forest.around(sources)
    groups = RootGroups(forest, sources)
    pair_weights = (
        groups.partners(weights, min_weight=min_weight)
        .selectExpr("src", "inline(partners)")
        .drop("score")
    )
    if groups.crowded is None:
        return pair_weights
    meetings = Meetings(forest, groups.crowded)
    return pair_weights.union(
        meetings.rows(weights.scoring.pairs_with_self)
        .selectExpr("src", "dst", f"{weights.credit('depth', 'height')} AS credit")
        .repartition(meetings.n_tasks, "src", "dst")
        .groupBy("src", "dst")
        .agg(expr("sum(credit) AS weight"), expr("int(count(1)) AS trees_met"))
        .filter(f"weight >= {min_weight}")
    )


def similarity_scores(
    forest: Forest,
    scoring: Scoring = Scoring(),
    sources: DataFrame | None = None,
    min_score: float = 0.0,
) -> DataFrame:
    """Return a sparse `(src, dst, weight, raw, score)` table of all pairs that meet and score at least `min_score`.

    `raw` is the sum of the per-tree contributions, `score` is their mean, and `weight` is the exact
    integer representation of `raw`. The output has one row per qualifying pair. To get only each leaf's
    top neighbours, use `top_k_similar`, which avoids materializing this table.
    """
    weights = build_weights(forest, scoring)
    return aggregate_pair_weights(
        forest, weights, sources, weights.least_weight(min_score)
    ).selectExpr(
        "src",
        "dst",
        "weight",
        f"{weights.raw('weight')} AS raw",
        f"{weights.score('weight')} AS score",
    )


def count_pairs(forest: Forest) -> int:
    """Count the ordered pairs of leaves that meet, in time linear in the number of leaves.

    For each subset of trees, leaves are grouped and counted by their roots. Inclusion-exclusion over
    the subsets then counts each pair once. With many trees, this falls back to enumerating the pairs.
    """
    if forest.n_trees > MOST_TREES_TO_COMBINE:
        return aggregate_pair_weights(forest, build_weights(forest)).count()
    leaf_roots_sql = (
        "sort_array(collect_list(struct(tree, size(path), element_at(path, -1))))"
    )
    subset_roots_sql = "filter(roots, (root, i) -> bit_get(subset, i) = 1)"
    return int(
        forest.paths.groupBy("leaf")
        .agg(
            expr(
                f"transform({leaf_roots_sql}, root -> substr(md5(to_json(root)), 1, 24)) AS roots"
            )
        )
        .groupBy("roots")
        .agg(expr("count(1) AS n"))
        .transform(spread, "roots")
        .selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(roots)) - 1)) AS subset"
        )
        .groupBy(
            expr(f"unhex(md5(concat_ws('', {subset_roots_sql})))"),
            expr("bit_count(subset) % 2 AS is_odd"),
        )
        .agg(expr("cast(sum(n) AS decimal(18, 0)) AS n"))
        .selectExpr("coalesce(sum(if(is_odd = 1, n, -n) * (n - 1)), 0)")
        .first()[0]
    )


def meetings_of_pairs(forest: Forest, pairs: DataFrame) -> DataFrame:
    """Expand each row of `pairs` into one row per tree in which its `src` and `dst` meet.

    Adds `tree`, `depth` and `height`. Only the two paths are compared, so the cost per pair does not
    depend on how many other leaves they meet.
    """
    src_paths = forest.paths.selectExpr("tree", "leaf AS src", "path AS src_path")
    dst_paths = forest.paths.selectExpr("tree", "leaf AS dst", "path AS dst_path")
    depth_sql = meeting_depth_sql("src_path", "dst_path", forest.max_depth)
    return (
        pairs.join(src_paths, "src")
        .join(dst_paths, ["dst", "tree"])
        .selectExpr(
            *pairs.columns, "tree", f"{depth_sql} AS depth", "size(src_path) AS height"
        )
        .filter("depth IS NOT NULL")
    )


def score_pairs(forest: Forest, pairs: DataFrame, decay: float = 0.8) -> DataFrame:
    """Add `score` and `trees_met` to rows with `src` and `dst`.

    Both are null if either id is not a leaf, and 0 for self-pairs or leaves that never meet. Only the
    paths of leaves referenced in `pairs` are traced.
    """
    weights = build_weights(forest, Scoring(decay))
    valid_pairs = pairs.select("src", "dst").distinct()
    for join_key in ("src", "dst"):
        valid_pairs = valid_pairs.join(
            prepare_for_skew_join(forest.leaves, "node").selectExpr(
                f"node AS {join_key}"
            ),
            join_key,
            "left_semi",
        )
    valid_pairs = stage(valid_pairs)
    subforest = forest.only(
        valid_pairs.selectExpr("explode(array(src, dst)) AS node").distinct()
    )
    contributions = meetings_of_pairs(
        subforest, valid_pairs.filter("src <> dst")
    ).selectExpr("src", "dst", f"{weights.credit('depth', 'height')} AS credit")
    scored = (
        contributions.union(valid_pairs.selectExpr("src", "dst", "0L"))
        .groupBy("src", "dst")
        .agg(
            expr(f"{weights.score('sum(credit)')} AS score"),
            expr("int(count(1) - 1) AS trees_met"),
        )
    )
    return pairs.join(prepare_for_skew_join(scored, "src"), ["src", "dst"], "left")
