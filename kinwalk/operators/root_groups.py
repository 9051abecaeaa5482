"""Score sources against the leaves that share their roots, without materializing a row per meeting.

Each root's leaves are packed into one row in depth-first order, along with the depth at which each
merges with its predecessor. The meeting depth of any two leaves is the maximum merge depth between them.
Sources are hashed into buckets of bounded workload, and each root is replicated once to every bucket that
contains one of its sources. Tasks aggregate and rank the meetings as arrays and emit only the results.
For large forests, roots are also packed using arrays, and the replicas are shuffled in batches (parcels).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinwalk.functions import parcels
from kinwalk.functions.leaf_runs import DEPTHS_SCHEMA, PARTNER_SCHEMA, BucketScorer
from kinwalk.functions.parcel_paths import copy_roots
from kinwalk.functions.paths import common_prefix_length_sql
from kinwalk.functions.weights import MAX_VALUE_BY_TYPE, Weights
from kinwalk.operators import skew
from kinwalk.operators.forest import Forest
from kinwalk.sources.scratch import StagedTable, stage

# A root with more leaves than this is never packed into a row.
WIDEST_ROOT = 8192
MEETINGS_PER_BUCKET = 2_000_000
BUCKETS_PER_TASK = 16
# Maximum total number of leaves across the replicas exploded from one root row.
LEAVES_COPIED_AT_ONCE = 1 << 20
PATH_ENTRIES_PER_TASK = 4_000_000

_ROOT = ["root", "tree", "height"]


class RootGroups:
    """The leaves in `sources` and `targets` (column `node`; None for all), grouped by root.

    `crowded` holds the sources under roots too wide to pack, or is None if there are none. These sources are
    excluded from `partners` and must be scored separately. `n_crowded` is their count, and `n_wide_meetings`
    counts their meetings under those roots. With `prune`, roots without a source are filtered out first.
    """

    def __init__(
        self,
        forest: Forest,
        sources: DataFrame | None = None,
        targets: DataFrame | None = None,
        prune: bool = True,
    ):
        members = forest.paths.selectExpr(
            "*", "size(path) AS height", "element_at(path, -1) AS root"
        )
        members = _add_membership_flag(
            _add_membership_flag(members, sources, "is_source"), targets, "is_target"
        ).filter("is_source OR is_target")
        if sources is not None and prune:
            source_roots = members.filter("is_source").select(*_ROOT).distinct()
            members = stage(
                members.join(
                    skew.prepare_for_skew_join(source_roots, "root"), _ROOT, "left_semi"
                )
            )
        root_sizes = members.groupBy(*_ROOT).agg(
            expr("count(1) AS n_leaves"), expr("count_if(is_source) AS n_sources")
        )
        n_meetings, max_width, n_members = root_sizes.selectExpr(
            f"sum(if(n_leaves <= {WIDEST_ROOT}, n_sources * n_leaves, 0))",
            "max(n_leaves)",
            "sum(n_leaves)",
        ).first()

        self.crowded: DataFrame | None = None
        self.n_crowded = self.n_wide_meetings = 0
        if max_width and max_width > WIDEST_ROOT:
            wide_roots = StagedTable(
                root_sizes.filter(f"n_leaves > {WIDEST_ROOT}"),
                n_meetings="sum(double(n_sources) * n_leaves)",
            )
            wide_members = members.filter("is_source").join(
                wide_roots.rows, _ROOT, "left_semi"
            )
            wide_sources = StagedTable(
                wide_members.selectExpr("leaf AS node").distinct()
            )
            self.crowded = wide_sources.rows
            self.n_crowded = wide_sources.count
            self.n_wide_meetings = int(wide_roots.measures["n_meetings"])
            members = _add_membership_flag(
                members.join(wide_roots.rows, _ROOT, "left_anti"),
                self.crowded,
                "is_crowded",
            )
            members = members.withColumn(
                "is_source", expr("is_source AND NOT is_crowded")
            )
        self._members, self._sizes = members, root_sizes
        self._n_meetings = n_meetings or 0
        self._max_depth = forest.max_depth
        self._widest = min(max_width or 0, WIDEST_ROOT)
        self._n_members = n_members or 0

    @property
    def mean_width(self) -> float:
        """Average number of leaves a path meets under packable roots, including its own leaf."""
        return self._n_meetings / max(self._n_members, 1)

    def partners(
        self,
        weights: Weights,
        k: int | None = None,
        min_weight: int = 0,
        with_depths: bool = False,
    ) -> DataFrame:
        """Return one row per source with `src`, `n_met` and `partners`, an array of `(dst, weight, score, trees_met)`.

        If `k` is set, keep the top `k` by weight and then id. Otherwise keep all with at least `min_weight`.
        `with_depths` adds the `depths` of the meetings with each partner.
        Spark underestimates the size of this result, so stage it or add a merge hint before joining.
        """
        n_tasks, n_buckets = self._layout(self._n_meetings)
        bucket = f"if(is_source, pmod(hash(leaf), {n_buckets}), -1)"
        scorer = self._scorer(weights, k, min_weight, with_depths)
        extra_columns = [DEPTHS_SCHEMA] * with_depths
        if self._n_members > skew.GROUP_LIMIT:
            replicas = self._copies_in_parcels(bucket)
            return _score_buckets(
                replicas,
                n_tasks,
                scorer.score_parcels,
                "string",
                weights,
                *extra_columns,
            )
        roots = self._packed(bucket).selectExpr(
            "*", "array_remove(array_distinct(buckets), -1) AS wanted_in"
        )
        if self._widest * min(self._widest, n_buckets) > LEAVES_COPIED_AT_ONCE:
            roots = assign_replication_tasks(roots, n_tasks)
        replicas = roots.selectExpr(
            "* EXCEPT (root, tree, wanted_in)", "explode(wanted_in) AS bucket"
        )
        return _score_buckets(
            replicas, n_tasks, scorer.score_leaves, "string", weights, *extra_columns
        )

    def bag_partners(
        self, bags: DataFrame, weights: Weights, k: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Compute `partners` for owners of multiple leaves, given as distinct `(owner, leaf)` rows.

        Each partner's weight is summed over the owner's leaves, and those leaves are excluded as partners.
        Also returns the input rows of owners too large for one bucket, or None if there are none.
        """
        leaf_roots = self._members.select("leaf", *_ROOT).join(
            skew.prepare_for_skew_join(self._sizes, "root"), _ROOT
        )
        leaf_loads = leaf_roots.groupBy("leaf").agg(expr("sum(n_leaves) AS load"))
        if self.crowded is not None:
            leaf_loads = leaf_loads.union(
                self.crowded.selectExpr("node", f"{MEETINGS_PER_BUCKET + 1}L")
            )
        max_leaves = MAX_VALUE_BY_TYPE[weights.sql_type] // weights.highest
        fits_bucket_sql = (
            f"(load <= {MEETINGS_PER_BUCKET} AND n_leaves <= {max_leaves})"
        )
        owners = StagedTable(
            bags.join(skew.prepare_for_skew_join(leaf_loads, "leaf"), "leaf")
            .groupBy("owner")
            .agg(expr("sum(load) AS load"), expr("count(1) AS n_leaves")),
            n_meetings=f"coalesce(sum(if({fits_bucket_sql}, load, 0)), 0)",
            n_heavy=f"count_if(NOT {fits_bucket_sql})",
        )
        oversized_owners = owners.rows.filter(f"NOT {fits_bucket_sql}")
        n_tasks, n_buckets = self._layout(owners.measures["n_meetings"])
        queries = (
            bags.join(oversized_owners, "owner", "left_anti")
            .selectExpr("*", f"pmod(hash(owner), {n_buckets}) AS bucket")
            .repartitionById(n_tasks, "bucket")
            .join(self._members, "leaf")
            .groupBy(*_ROOT, "bucket")
            .agg(expr("collect_list(struct(owner, leaf)) AS asks"))
        )
        roots = queries.join(self._packed("0").hint("merge"), _ROOT).drop(
            "root", "tree", "buckets"
        )
        score_fn = self._scorer(weights, k, 0).score_bags
        scored = _score_buckets(
            roots, n_tasks, score_fn, dict(bags.dtypes)["owner"], weights
        )
        return scored, (
            bags.join(oversized_owners, "owner", "left_semi")
            if owners.measures["n_heavy"]
            else None
        )

    def _layout(self, n_meetings: int) -> tuple[int, int]:
        """Return the task and bucket counts, rounded so that every task has the same number of buckets."""
        n_buckets = skew.get_task_count(self._members, n_meetings, MEETINGS_PER_BUCKET)
        n_tasks = skew.get_task_count(self._members, n_buckets, BUCKETS_PER_TASK)
        return n_tasks, n_tasks * math.ceil(n_buckets / n_tasks)

    def _packed(self, bucket: str) -> DataFrame:
        """Pack each root that has a source into one row. `bucket` is SQL for a leaf's bucket (-1 for non-sources)."""
        member_sql = (
            f"struct(reverse(path) AS down, leaf, {bucket} AS bucket, is_target)"
        )
        # In root-to-leaf order, two paths share a prefix up to the point where they diverge.
        prefix_length_sql = common_prefix_length_sql(
            "down", "members[i - 1].down", self._max_depth
        )
        return (
            self._members.groupBy(*_ROOT)
            .agg(expr(f"collect_list({member_sql}) AS members"))
            .filter("array_max(members.bucket) >= 0")
            .selectExpr(*_ROOT, "sort_array(members) AS members")
            .selectExpr(
                *_ROOT,
                "members.leaf AS leaves",
                f"transform(members.down, (down, i) -> smallint(if(i = 0, 0, height + 1 - {prefix_length_sql}))) AS splits",
                "members.bucket AS buckets",
                "members.is_target AS is_target",
            )
        )

    def _copies_in_parcels(self, bucket: str) -> DataFrame:
        """Return `(bucket, parcel)` batches of the packed roots that have a source in each bucket."""
        n_tasks = skew.get_task_count(
            self._members, self._n_members * self._max_depth, PATH_ENTRIES_PER_TASK
        )
        address_sql = f"pmod(hash({', '.join(_ROOT)}), {n_tasks}) AS address"
        return (
            self._members.selectExpr(
                "tree", "leaf", "path", f"{bucket} AS bucket", "is_target", address_sql
            )
            .mapInArrow(parcels.pack, parcels.PARCELS)
            .repartitionById(n_tasks, expr("int(address)"))
            .mapInArrow(copy_roots, parcels.PARCELS)
            .selectExpr("int(address) AS bucket", "parcel")
        )

    def _scorer(
        self,
        weights: Weights,
        k: int | None,
        min_weight: int,
        with_depths: bool = False,
    ) -> BucketScorer:
        depths = range(self._max_depth + 1)
        weight_matrix = [
            [weights.value(depth, height) if depth else 0 for height in depths]
            for depth in depths
        ]
        with_self = weights.scoring.pairs_with_self
        return BucketScorer(
            weights.array(weight_matrix),
            weights.divisor,
            with_self,
            k,
            min_weight,
            with_depths,
        )


def assign_replication_tasks(roots: DataFrame, n_tasks: int) -> DataFrame:
    """Split each packed root's destination buckets (`wanted_in`) into chunks and distribute them across tasks."""
    chunk_size_sql = f"int(greatest({LEAVES_COPIED_AT_ONCE} DIV size(leaves), 1))"
    return (
        roots.selectExpr(
            "*", f"explode(sequence(1, size(wanted_in), {chunk_size_sql})) AS start"
        )
        .withColumn("wanted_in", expr(f"slice(wanted_in, start, {chunk_size_sql})"))
        .repartitionById(
            n_tasks,
            expr(
                f"int(pmod(hash(root, tree) + start DIV {chunk_size_sql}, {n_tasks}))"
            ),
        )
        .drop("start")
    )


def _score_buckets(
    roots: DataFrame,
    n_tasks: int,
    score: Callable,
    source_type: str,
    weights: Weights,
    *extra_columns: str,
) -> DataFrame:
    schema = ", ".join(
        [f"src {source_type}", PARTNER_SCHEMA.format(weights.sql_type), *extra_columns]
    )
    return (
        roots.repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(lambda table: score(table), schema)
    )


def _add_membership_flag(
    members: DataFrame, nodes: DataFrame | None, name: str
) -> DataFrame:
    if nodes is None:
        return members.selectExpr("*", f"true AS {name}")
    joined = members.join(
        nodes.selectExpr("node AS leaf", "node").distinct(), "leaf", "left"
    )
    return joined.selectExpr("* EXCEPT (node)", f"node IS NOT NULL AS {name}")
