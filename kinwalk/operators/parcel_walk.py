"""Random walk steps for large graphs, with walkers kept in batches between depths.

Node and via adjacency lists are hash-partitioned into shards. Spark shuffles walkers between them in batches
(parcels), one per pair of shards, so only recorded steps are expanded into rows. Transitions match those of `steps`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinwalk.functions import parcels
from kinwalk.functions.parcel_hops import (
    HOP_OUTPUT_SCHEMA,
    HopExecutor,
    unpack_arrivals,
)
from kinwalk.operators import skew
from kinwalk.operators.walk_index import WalkIndex
from kinwalk.session import run_concurrently
from kinwalk.sources.scratch import StagedTable

# Maximum number of visits in the histories a task merges at once, as a multiple of the maximum array length.
ARRAYS_AT_ONCE = 32


class BatchedWalk:
    """Run walk steps with a fixed seed on an index that has `node_shards`. See `HopExecutor` for `marked_only`."""

    def __init__(self, index: WalkIndex, seed: int, marked_only: bool = False):
        trees_per_batch = max(
            skew.GROUP_LIMIT * index.n_shards // max(index.n_nodes, 1), 1
        )
        if marked_only:
            # Marked walkers cannot fall back to rows, so allow for a hub that gets two visits per node in every tree.
            trees_per_batch = min(
                trees_per_batch,
                max(ARRAYS_AT_ONCE * skew.GROUP_LIMIT // max(2 * index.n_nodes, 1), 1),
            )
        self._index = index
        self._hops = HopExecutor(
            index.n_nodes, index.n_shards, trees_per_batch, int(seed), marked_only
        )

    def pack(self, arrivals: DataFrame) -> DataFrame:
        mark_columns = {"mark"} & set(arrivals.columns)
        return arrivals.select("tree", "node_id", "history", *mark_columns).mapInArrow(
            self._hops.pack, HOP_OUTPUT_SCHEMA
        )

    def seed(self, nodes: DataFrame, trees: Sequence[int]) -> DataFrame:
        """Create a packed walker per tree for each of `nodes(node_id, mark)`, replicating across trees within tasks."""
        n_shards = self._index.n_shards
        partitioned = nodes.select("node_id", "mark").repartitionById(
            n_shards, expr(f"int(node_id % {n_shards})")
        )
        return partitioned.mapInArrow(
            partial(self._hops.start, trees=trees), HOP_OUTPUT_SCHEMA
        )

    def step(
        self, packed: DataFrame, depth: int, stop_nodes: DataFrame | None = None
    ) -> StagedTable:
        """Advance packed walkers to `depth`, excluding those at any of `stop_nodes(tree, node_id)`."""
        if stop_nodes is not None:
            packed = packed.union(
                self.pack(
                    stop_nodes.selectExpr("*", "cast(NULL AS array<bigint>) AS history")
                )
            )
        packed = packed.filter("address IS NOT NULL").select("address", "parcel")
        node_partitions = self._beside(packed, self._index.node_shards)
        return self.land(
            node_partitions.mapInArrow(
                partial(self._hops.to_vias, depth=depth), parcels.PARCELS
            ),
            depth,
        )

    def step_from_any_depth(self, arrivals: DataFrame) -> DataFrame | None:
        """Return the steps for arrivals with a per-row `depth`, or None if there are none or histories are too long."""
        walkers = arrivals.select("tree", "node_id", "history", "depth")
        packed = self.stored(
            walkers.mapInArrow(
                self._hops.pack_levels, f"{HOP_OUTPUT_SCHEMA}, depth int"
            )
        )
        if not packed.count or not self.can_merge(packed):
            return None

        def compute_steps(depth: int) -> DataFrame:
            return self.recorded_steps(
                self.step(packed.rows.filter(f"depth = {depth}"), depth).rows, depth
            )

        depths = packed.rows.selectExpr("collect_set(depth)").first()[0]
        return reduce(
            DataFrame.union,
            run_concurrently(arrivals.sparkSession, compute_steps, depths),
        )

    def land(self, outgoing: DataFrame, depth: int) -> StagedTable:
        """Run the second hop (via to node) for batches of walkers that have sampled their vias."""
        via_partitions = self._beside(outgoing, self._index.shards)
        return self.stored(
            via_partitions.mapInArrow(
                partial(self._hops.to_nodes, depth=depth), HOP_OUTPUT_SCHEMA
            )
        )

    @staticmethod
    def stored(hop_output: DataFrame) -> StagedTable:
        return StagedTable(
            hop_output, n_alive="count(address)", n_visits="coalesce(sum(n_visits), 0)"
        )

    def can_merge(self, *hop_outputs: StagedTable) -> bool:
        """Return whether the histories for each address fit in a single task."""
        max_visits = ARRAYS_AT_ONCE * skew.GROUP_LIMIT
        if sum(table.measures["n_visits"] for table in hop_outputs) <= max_visits:
            return True
        combined = reduce(DataFrame.union, (table.rows for table in hop_outputs))
        visit_counts = combined.groupBy("address").agg(expr("sum(n_visits) AS load"))
        return visit_counts.filter(f"load > {max_visits}").isEmpty()

    def arrivals(self, hop_output: DataFrame, depth: int) -> DataFrame:
        """Unpack the walkers about to enter `depth` into the row format expected by `steps`."""
        packed = hop_output.filter("address IS NOT NULL").select("parcel")
        walkers = packed.mapInArrow(
            unpack_arrivals, "tree int, node_id bigint, history array<bigint>"
        )
        enriched = walkers.join(self._index.nodes, "node_id")
        return enriched.selectExpr(
            "tree", f"{depth} AS depth", "node", "node_id", "node_degree", "history"
        )

    @staticmethod
    def recorded_steps(hop_output: DataFrame, depth: int) -> DataFrame:
        packed = hop_output.filter("address IS NULL")
        schema = "tree int, child string, via string, parent string"
        steps = packed.select("steps").mapInArrow(
            partial(parcels.contents, column="steps"), schema
        )
        return steps.selectExpr("tree", f"{depth} AS depth", "child", "via", "parent")

    def _beside(self, packed: DataFrame, shards: DataFrame) -> DataFrame:
        """Co-partition batches with their shards. Each partition has a shard's sorted pieces, then batches by address."""
        n_shards = self._index.n_shards
        with_shard = packed.selectExpr("*", f"int(pmod(address, {n_shards})) AS shard")
        if self._index.shard_buckets:
            copartitioned = self._index.shard_buckets.beside(with_shard, shards)
        else:
            copartitioned = with_shard.unionByName(
                shards, allowMissingColumns=True
            ).repartitionById(n_shards, "shard")
        return copartitioned.sortWithinPartitions("address", "piece")
