"""Build the shards of a large graph directly from its edges.

Spark shuffles the edges to their via shards, then in packed batches to their node shards. Each task sorts its
bounded partition as arrays, which counts duplicate edges and assigns all positions without a window function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kinwalk.functions import parcels
from kinwalk.functions.edge_lists import (
    INDEXED_EDGES_SCHEMA,
    AdjacencyListSorter,
    placed_edges,
)
from kinwalk.functions.list_shards import CHUNK_SCHEMA
from kinwalk.operators import skew
from kinwalk.operators.graph import degrees
from kinwalk.sources import bucketed
from kinwalk.sources.scratch import scratch_scope

_N_BINS = 1 << 12
# With this many candidate keys per bucket, the probability that none hashes to a given bucket is below 1e-27.
_N_CANDIDATE_KEYS = 64


def compute_degree_upper_bound(graph: DataFrame, vertex_col: str) -> int:
    """Return an upper bound on the degrees in `vertex_col`, counting by hash bin to avoid shuffling the edges."""
    bin_counts = graph.groupBy(expr(f"pmod(hash({vertex_col}), {_N_BINS})")).count()
    return bin_counts.selectExpr("coalesce(max(count), 0)").first()[0]


class ShardedEdges:
    """The deduplicated edges of a materialized `graph(node, via)`, batched by both node shard and via shard.

    `nodes` holds `(node, node_id, node_degree)`, with ids assigned from 0 in node name order.
    """

    def __init__(
        self,
        graph: DataFrame,
        n_shards: int,
        lane_length: int,
        repeats_weight_both_hops: bool,
    ):
        with scratch_scope() as retain:
            indexed_nodes = skew.add_row_index(degrees(graph), "node", "node_id")
            self.nodes = retain(
                indexed_nodes.selectExpr("node", "node_id", "degree AS node_degree")
            )
            self._sorter = AdjacencyListSorter(
                self.nodes.count, n_shards, lane_length, repeats_weight_both_hops
            )
            self._parcels = retain(
                graph.join(
                    self.nodes.lookup().withColumnRenamed("node_degree", "node_total"),
                    "node",
                )
                .withColumn("shard", expr(f"pmod(hash(via), {n_shards})"))
                .repartitionById(n_shards, "shard")
                .mapInArrow(self._sorter.deal, f"{parcels.PARCELS}, for_nodes boolean")
            )

    def via_pieces(self) -> DataFrame:
        return self._delivered("NOT for_nodes").mapInArrow(
            self._sorter.via_pieces, CHUNK_SCHEMA
        )

    def node_pieces(self) -> DataFrame:
        return self._delivered("for_nodes").mapInArrow(
            self._sorter.node_pieces, CHUNK_SCHEMA
        )

    def rows(self) -> DataFrame:
        """Return each distinct edge with its endpoint ids and its positions in their adjacency lists."""
        return self._delivered("for_nodes").mapInArrow(
            placed_edges, INDEXED_EDGES_SCHEMA
        )

    def discard(self) -> None:
        self.nodes.discard()
        self._parcels.discard()

    def _delivered(self, condition: str) -> DataFrame:
        return self._parcels.rows.filter(condition).repartitionById(
            self._sorter.n_shards, expr("int(address)")
        )


class ShardBuckets:
    """Bucketed tables with one shard per bucket, so that a step shuffles the walkers but not the graph."""

    def __init__(self, spark: SparkSession, n_shards: int):
        keys = spark.range(_N_CANDIDATE_KEYS * n_shards).selectExpr(
            "id", f"pmod(hash(id), {n_shards}) AS bucket"
        )
        bucket_keys = ", ".join(
            f"{key}L"
            for _, key in sorted(keys.groupBy("bucket").min("id").take(n_shards))
        )
        self._spark = spark
        self._n_shards = n_shards
        self._slot = f"array({bucket_keys})[shard]"

    @staticmethod
    def are_possible(spark: SparkSession, n_shards: int) -> bool:
        is_enabled = (
            spark.conf.get("spark.sql.sources.bucketing.enabled").lower() == "true"
        )
        return is_enabled and n_shards <= bucketed.get_max_buckets(spark)

    def write(self, chunks: DataFrame, path: str) -> DataFrame:
        metadata = bucketed.write(
            chunks.selectExpr("*", f"{self._slot} AS slot"),
            ["slot"],
            self._n_shards,
            path,
        )
        return bucketed.read(self._spark, path, metadata)

    def beside(self, batches: DataFrame, chunks: DataFrame) -> DataFrame:
        """Co-locate `batches(shard, address, parcel)` with the bucketed `chunks`, in one partition per shard."""
        # One request row per shard, with a null address, fetches its chunks. The batches pass through unmatched.
        requests = self._spark.range(self._n_shards, numPartitions=1).selectExpr(
            "int(id) AS shard"
        )
        combined = batches.unionByName(requests, allowMissingColumns=True).selectExpr(
            "*", f"{self._slot} AS wanted"
        )
        stored = chunks.drop("shard").hint("shuffle_hash")
        join_condition = expr("wanted = slot AND address IS NULL")
        return (
            combined.repartition(self._n_shards, "wanted")
            .join(stored, join_condition, "left")
            .drop("wanted", "slot")
        )
