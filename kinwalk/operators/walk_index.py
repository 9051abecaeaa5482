"""A graph's node and via adjacency lists, stored as tables indexed by position.

Sampling a neighbor uniformly takes a random offset and an equi-join. The cost is independent of vertex
degree, and walkers passing through a hub are spread across all of its positions. The tables live on shared
storage and are bucketed by the join keys, so only the walkers are shuffled. The index survives executor
loss, and a persisted index can be reused by any number of jobs.

If every via's adjacency list fits in a task, the lists are also packed into shards. Merging walkers, skipping visited
nodes and sampling the next node then take a single pass over the via's shard instead of an aggregation and two joins.
"""

from __future__ import annotations

import math
import uuid
from contextlib import ExitStack, suppress
from threading import RLock
from typing import Self

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kinwalk.functions import bitmaps
from kinwalk.functions.list_shards import CHUNK_SCHEMA, pack_pieces
from kinwalk.functions.packed_lists import PackedAdjacencyLists
from kinwalk.operators import skew
from kinwalk.operators.graph import degrees
from kinwalk.operators.shard_tables import (
    ShardedEdges,
    ShardBuckets,
    compute_degree_upper_bound,
)
from kinwalk.session import run_concurrently
from kinwalk.sources import bucketed, files
from kinwalk.sources.scratch import ScratchDir, StagedTable, scratch_scope, stage
from kinwalk.sources.tables import checksum, write_table

# Duplicate edge modes: duplicates weight both hops of a step, or only the hop to the via.
BOTH_HOPS = "both_hops"
FIRST_HOP = "first_hop"

EXIT = ["node_id", "exit"]
MANIFEST = "walk-index.json"
_EDGE_BYTES = "48 + octet_length(node) + octet_length(via)"

# A temporary index up to this estimated size is broadcast instead of bucketed.
BROADCAST_BYTES = 32 << 20
BYTES_PER_BUCKET = 64 << 20
# Approximate maximum number of blocks in one page of a via's bitmap.
BLOCKS_PER_PAGE = 512
BYTES_PER_SHARD = 16 << 20
# Sharding is skipped if any via's adjacency list has more positions than this.
LONGEST_LIST = 4_000_000
# Input larger than this is likely to need sharding. If it does, the edges are sorted directly into shards.
LARGE_INPUT_BYTES = 8 << 20
# Directly sorted shards are larger, since each step produces a batch for every pair of shards.
BYTES_PER_SORTED_SHARD = 48 << 20


class WalkIndex:
    """A temporary index for random walks on `graph(node, via)`, which has one row per edge.

    Vertices are assigned numeric ids, so a walker's history takes at most eight bytes per visit.

    - `edges`: each distinct edge with its endpoint ids and its positions in their adjacency lists
    - `nodes`: `node`, `node_id`, `node_degree`
    - `exits`: (`node_id`, `exit`) -> `via_id`, `via`, `via_degree`
    - `members`: (`via_id`, `page`) -> a page of the bitmap of the via's nodes (see `functions.bitmaps`)
    - `targets`: (`via_id`, `pos`) -> `parent`, `parent_id`, `parent_degree`
    - `shards`: the via adjacency lists (see `functions.list_shards`), or None if any is too long
    - `node_shards`: the node adjacency lists, or None if any node or via list is too long

    For a small graph, the broadcast `packed` lists replace the last five. The three bucketed tables are written on
    first access, as are the `edges` of a graph that was sorted directly into shards (see `shard_tables`).
    Use the index as a context manager to release its resources. Only `lasting_degrees` remains readable after exit.
    """

    path: str | None = None
    packed: Broadcast | None = None
    shards: DataFrame | None = None
    node_shards: DataFrame | None = None
    shard_buckets: ShardBuckets | None = None

    def __init__(self, graph: DataFrame, repeats: str = BOTH_HOPS):
        spark = graph.sparkSession
        self._held = ExitStack()
        self.lasting_degrees = degrees(graph)
        if files.total_size_exceeds(
            spark, graph.inputFiles(), LARGE_INPUT_BYTES
        ) and self._sort(graph, repeats):
            return
        indexed = self._held.enter_context(_place(graph, repeats))
        self._describe(indexed.rows, indexed.measures)
        if indexed.measures["n_bytes"] <= BROADCAST_BYTES:
            self.packed = spark.sparkContext.broadcast(
                tuple(PackedAdjacencyLists.of(indexed.rows.toArrow()))
            )
            self._held.callback(self.packed.destroy)
        else:
            folder = self._held.enter_context(ScratchDir(spark, "walk-index")).path
            edges = _write_edges(indexed.rows, folder)
            indexed.discard()
            self._describe(edges, indexed.measures)
            self._open(folder, _write_lookups(edges, indexed.measures, folder, []))

    @property
    def edges(self) -> DataFrame:
        if self._edges is None:
            with self._lock:
                if self._edges is None:
                    self._edges = write_table(
                        self._dealt.rows(), f"{self._folder}/edges"
                    )
        return self._edges

    @property
    def degrees(self) -> DataFrame:
        return self.nodes.selectExpr("node", "node_degree AS degree")

    @property
    def exits(self) -> DataFrame:
        return self._lookup("exits")

    @property
    def members(self) -> DataFrame:
        return self._lookup("members")

    @property
    def targets(self) -> DataFrame:
        return self._lookup("targets")

    @property
    def n_shards(self) -> int:
        return self._layout["shards"]["n_shards"]

    def by_shard(self, walkers: DataFrame) -> DataFrame:
        """Co-locate each shard's chunks with the walkers at its vias, one partition per shard. Drops `via_degree`."""
        salt = f"pmod(xxhash64(node_id, tree), {_n_lanes('via_degree', self._layout['shards'])})"
        routed = walkers.selectExpr(
            "* EXCEPT (via_degree)", _shard_id_sql(salt, self._layout["shards"])
        )
        combined = routed.unionByName(
            self.shards.drop("slot"), allowMissingColumns=True
        )
        return combined.repartitionById(self.n_shards, "shard")

    def by_exit(self, walkers: DataFrame) -> DataFrame:
        """Repartition walkers by the join key of `exits`, so the join needs no further shuffle."""
        return walkers.repartition(self._layout["n_buckets"], *EXIT)

    def n_pages(self, via_degree: str) -> str:
        """Return a SQL expression for the number of pages a via has in `members`."""
        return _page_count_sql(
            via_degree, self.n_nodes, self._layout["blocks_per_page"]
        )

    def _sort(self, graph: DataFrame, repeats: str) -> bool:
        """Sort the edges directly into shards.

        Returns False if the graph is small, has null or non-string ids, or may have oversized adjacency lists.
        """
        _validate_repeats(repeats)
        graph = graph.select("node", "via")
        if any(dtype != "string" for _, dtype in graph.dtypes):
            return False
        with StagedTable(
            graph,
            n_bytes=f"coalesce(sum({_EDGE_BYTES}), 0)",
            n_unnamed="count_if(node IS NULL OR via IS NULL)",
            checksum="string(sum(cast(xxhash64(node, via) AS decimal(28, 0))))",
        ) as staged:
            metrics = staged.measures
            if metrics["n_bytes"] <= BROADCAST_BYTES or metrics["n_unnamed"]:
                return False
            degree_bounds = (
                compute_degree_upper_bound(staged.rows, column)
                for column in graph.columns
            )
            if staged.count > LONGEST_LIST and any(
                bound > LONGEST_LIST for bound in degree_bounds
            ):
                return False
            shard_layout = _plan_shard_layout(
                graph, metrics | {"n_positions": staged.count}, BYTES_PER_SORTED_SHARD
            )
            self._dealt = ShardedEdges(
                staged.rows,
                **shard_layout,
                repeats_weight_both_hops=repeats == BOTH_HOPS,
            )
        self._held.callback(self._dealt.discard)
        self.nodes, self.n_nodes, self.checksum = (
            self._dealt.nodes.rows,
            self._dealt.nodes.count,
            metrics["checksum"],
        )
        self._edges, self._measures = None, {"n_nodes": self.n_nodes, "heaviest": None}
        table_layouts = dict.fromkeys(
            ("shards", "node_shards"), shard_layout | {"by_id": True}
        )
        self._store_sorted(
            graph.sparkSession, _plan_bucket_layout(graph, metrics) | table_layouts
        )
        return True

    def _store_sorted(self, spark: SparkSession, layout: dict) -> None:
        folder = self._held.enter_context(ScratchDir(spark, "walk-index")).path
        n_shards = layout["shards"]["n_shards"]
        self._folder, self._layout, self._lookups, self._lock = (
            folder,
            layout,
            {},
            RLock(),
        )
        if ShardBuckets.are_possible(spark, n_shards):
            self.shard_buckets = ShardBuckets(spark, n_shards)
        write = self.shard_buckets.write if self.shard_buckets else write_table
        tables = [
            (self._dealt.via_pieces(), f"{folder}/shards"),
            (self._dealt.node_pieces(), f"{folder}/node_shards"),
        ]
        self.shards, self.node_shards = run_concurrently(
            spark, lambda table: write(*table), tables
        )

    def _describe(self, edges: DataFrame, metrics: dict) -> None:
        self._edges, self.n_nodes, self.checksum = (
            edges,
            metrics["n_nodes"],
            metrics["checksum"],
        )
        self._measures = metrics
        self.nodes = edges.filter("node_start = 0").selectExpr(
            "node", "node_id", "node_total AS node_degree"
        )

    def _open(self, folder: str, layout: dict) -> None:
        self._folder, self._layout, self._lookups, self._lock = (
            folder,
            layout,
            {},
            RLock(),
        )
        if "shards" in layout:
            self.shards = self.edges.sparkSession.read.schema(CHUNK_SCHEMA).parquet(
                f"{folder}/shards"
            )
        if "node_shards" in layout:
            self.node_shards = self.edges.sparkSession.read.schema(
                CHUNK_SCHEMA
            ).parquet(f"{folder}/node_shards")

    def _lookup(self, name: str) -> DataFrame:
        with self._lock:
            if name not in self._lookups:
                layout = self._layout
                path = f"{self._folder}/{name}"
                table_spec = layout.get(name) or _write_lookup(
                    name, self.edges, self._measures, layout, path
                )
                self._lookups[name] = bucketed.read(
                    self.edges.sparkSession, path, table_spec
                ).hint(layout["join"])
            return self._lookups[name]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._held.close()


class StoredWalkIndex(WalkIndex):
    """An index persisted at `path` by `store_walk_index`, in any session. Opening it triggers no Spark job."""

    def __init__(self, spark: SparkSession, path: str):
        manifest = files.read_marker(spark, f"{path}/{MANIFEST}")
        if manifest is None:
            raise FileNotFoundError(f"{path} holds no finished walk index")
        if "members" not in manifest:
            raise ValueError(
                f"the walk index at {path} has no bitmaps; store it again in a new folder"
            )
        self.path = path
        self.repeats = manifest["repeats"]
        self._held = ExitStack()
        folder = f"{path}/{manifest['folder']}"
        self._describe(
            spark.read.schema(manifest["edges"]).parquet(f"{folder}/edges"), manifest
        )
        self._open(folder, manifest)
        self.lasting_degrees = self.degrees


def store_walk_index(
    graph: DataFrame, path: str, repeats: str = BOTH_HOPS
) -> StoredWalkIndex:
    """Persist an index of `graph` at `path`, or reuse the existing one.

    Raises ValueError if the existing index was built from different edges or with a different `repeats` mode.
    """
    spark, graph_checksum = graph.sparkSession, None
    if not files.exists(spark, f"{path}/{MANIFEST}"):
        folder = f"tables-{uuid.uuid4().hex}"
        with _place(graph, repeats) as indexed:
            edges = _write_edges(indexed.rows, f"{path}/{folder}")
        manifest = {
            "folder": folder,
            "repeats": repeats,
            "edges": edges.schema.toDDL(),
            **indexed.measures,
        }
        manifest |= _write_lookups(
            edges, indexed.measures, f"{path}/{folder}", ["exits", "members", "targets"]
        )
        with suppress(FileExistsError):
            files.write_marker(spark, f"{path}/{MANIFEST}", manifest)
        graph_checksum = manifest["checksum"]
    index = StoredWalkIndex(spark, path)
    if (index.repeats, index.checksum) != (
        repeats,
        graph_checksum or checksum(graph.select("node", "via")),
    ):
        raise ValueError(
            f"{path} indexes other edges, or under another rule for repeats"
        )
    return index


def _validate_repeats(repeats: str) -> None:
    if repeats not in (BOTH_HOPS, FIRST_HOP):
        raise ValueError(
            f"repeats must be {BOTH_HOPS!r} or {FIRST_HOP!r}, not {repeats!r}"
        )


def _place(graph: DataFrame, repeats: str) -> StagedTable:
    """Assign each distinct edge `weight` positions in its node's adjacency list and `length` in its via's."""
    _validate_repeats(repeats)
    with scratch_scope() as stage_result:
        edge_counts = StagedTable(
            graph.groupBy("node", "via").agg(expr("count(1) AS weight"))
        )
        indexed = edge_counts.rows.selectExpr(
            "*", f"{'weight' if repeats == BOTH_HOPS else '1L'} AS length"
        )
        if edge_counts.count <= skew.GROUP_LIMIT:
            indexed = skew.add_running_total(
                indexed, "node", "via", "weight", edge_counts.count
            )
            indexed = skew.add_running_total(
                indexed, "via", "node", "length", edge_counts.count
            )
        else:
            indexed = stage(
                skew.add_skew_aware_running_total(indexed, "node", "via", "weight")
            )
            indexed = skew.add_skew_aware_running_total(
                indexed, "via", "node", "length"
            )
        return stage_result(
            indexed,
            n_nodes="count_if(node_start = 0)",
            n_bytes=f"coalesce(sum(weight * ({_EDGE_BYTES})), 0)",
            n_positions="coalesce(sum(length), 0)",
            longest_list="coalesce(max(via_total), 0)",
            highest_degree="coalesce(max(node_total), 0)",
            heaviest="coalesce(max(weight), 0)",
            checksum="string(coalesce(sum(cast(xxhash64(node, via) AS decimal(19, 0)) * weight), 0))",
        )


def _write_edges(indexed: DataFrame, folder: str) -> DataFrame:
    """Write the edges with zero-based node ids in via adjacency list order, as the bitmaps require."""
    with scratch_scope():
        nodes = indexed.filter("node_start = 0").selectExpr(
            "node", "node_total AS n_members"
        )
        with_ids = skew.salted_join_totals(
            indexed.drop("node_id"),
            skew.add_row_index(nodes, "node", "node_id"),
            "node",
            "via",
        )
        return write_table(with_ids.select(indexed.columns), f"{folder}/edges")


def _plan_bucket_layout(edges: DataFrame, metrics: dict) -> dict:
    target_buckets = skew.get_task_count(edges, metrics["n_bytes"], BYTES_PER_BUCKET)
    n_buckets = min(target_buckets, bucketed.get_max_buckets(edges.sparkSession))
    # Unique keys keep the buckets balanced. Unless the bucket count is capped, each fits in a task's hash table.
    join_hint = "shuffle_hash" if n_buckets == target_buckets else "merge"
    return {
        "n_buckets": n_buckets,
        "join": join_hint,
        "blocks_per_page": BLOCKS_PER_PAGE,
    }


def _write_lookups(
    edges: DataFrame, metrics: dict, folder: str, names: list[str]
) -> dict:
    """Write the named lookup tables, plus the shards if the adjacency lists fit, and return their layout."""
    layout = _plan_bucket_layout(edges, metrics)

    def write_index_table(name: str) -> tuple[str, dict]:
        if name == "shards":
            return name, _write_shards(edges, metrics, f"{folder}/{name}")
        if name == "node_shards":
            return name, _write_node_shards(edges, metrics, f"{folder}/{name}")
        return name, _write_lookup(name, edges, metrics, layout, f"{folder}/{name}")

    table_names = (
        [*names, "shards"] if metrics["longest_list"] <= LONGEST_LIST else names
    )
    if max(metrics["longest_list"], metrics["highest_degree"]) <= LONGEST_LIST:
        table_names.append("node_shards")
    return layout | dict(
        run_concurrently(edges.sparkSession, write_index_table, table_names)
    )


def _write_lookup(
    name: str, edges: DataFrame, metrics: dict, layout: dict, path: str
) -> dict:
    """Write `exits`, `members` or `targets`, bucketed by its first two columns."""
    if name == "exits":
        lookup_df = skew.repeat_rows(
            edges, "weight", "copy", metrics["heaviest"]
        ).selectExpr(
            "node_id",
            "node_start + copy AS exit",
            "via_id",
            "via",
            "via_total AS via_degree",
        )
    elif name == "members":
        lookup_df = _build_member_pages(
            edges,
            _page_count_sql("via_total", metrics["n_nodes"], layout["blocks_per_page"]),
        )
    else:
        lookup_df = skew.repeat_rows(
            edges, "length", "copy", metrics["heaviest"]
        ).selectExpr(
            "via_id",
            "via_start + copy AS pos",
            "node AS parent",
            "node_id AS parent_id",
            "node_total AS parent_degree",
        )
    return bucketed.write(lookup_df, lookup_df.columns[:2], layout["n_buckets"], path)


def _write_shards(edges: DataFrame, metrics: dict, path: str) -> dict:
    """Hash-partition the via adjacency lists into shards.

    To limit skew, a hub's list is replicated to several shards (*lanes*) and its walkers are split among them.
    """
    layout = _plan_shard_layout(edges, metrics, BYTES_PER_SHARD)
    replicas = edges.selectExpr(
        "*", f"explode(sequence(0L, {_n_lanes('via_total', layout)} - 1)) AS lane"
    )
    entries = replicas.selectExpr(
        _shard_id_sql("lane", layout),
        "via_id",
        "via",
        "node_id",
        "node",
        "node_total",
        "length",
    )
    return _write_shard_entries(entries, ["via_id", "node_id"], layout, path)


def _write_node_shards(edges: DataFrame, metrics: dict, path: str) -> dict:
    """Shard the node adjacency lists by node id. Each entry records its via's first shard and replica count."""
    layout = _plan_shard_layout(edges, metrics, BYTES_PER_SHARD)
    entries = edges.selectExpr("*", _shard_id_sql("0", layout)).selectExpr(
        f"int(node_id % {layout['n_shards']}) AS shard",
        "node_id",
        "node",
        "node_start",
        "weight",
        "via_id",
        "shard AS via_shard",
        f"int({_n_lanes('via_total', layout)}) AS n_lanes",
    )
    return _write_shard_entries(entries, ["node_id", "node_start"], layout, path)


def _plan_shard_layout(edges: DataFrame, metrics: dict, bytes_per_shard: int) -> dict:
    n_shards = skew.get_task_count(edges, metrics["n_bytes"], bytes_per_shard)
    # Replica counts scale with cluster size, not graph size, so replicated data grows no faster than the edge count.
    n_splits = 4 * edges.sparkSession.sparkContext.defaultParallelism
    return {
        "n_shards": n_shards,
        "lane_length": max(
            math.ceil(metrics["n_positions"] / n_splits), skew.LEAST_SHARE
        ),
    }


def _write_shard_entries(
    entries: DataFrame, sort_cols: list[str], layout: dict, path: str
) -> dict:
    sorted_entries = entries.repartitionById(
        layout["n_shards"], "shard"
    ).sortWithinPartitions(*sort_cols)
    sorted_entries.drop("node_start").mapInArrow(
        pack_pieces, CHUNK_SCHEMA
    ).write.parquet(path)
    return layout


def _n_lanes(via_degree: str, layout: dict) -> str:
    return f"least(ceil({via_degree} / {layout['lane_length']}), {layout['n_shards']})"


def _shard_id_sql(salt: str, layout: dict) -> str:
    base_shard = "via_id" if layout.get("by_id") else "hash(via_id)"
    return f"int(pmod({base_shard} + {salt}, {layout['n_shards']})) AS shard"


def _build_member_pages(edges: DataFrame, n_pages: str) -> DataFrame:
    key = bitmaps.word_key_sql("node_id")
    bounds = (
        "array_append(sort_array(collect_list(via_start)), max(via_start + length))"
    )
    return (
        edges.groupBy(
            "via_id",
            expr(f"{bitmaps.page_id_sql(key, n_pages)} AS page"),
            expr(f"{key} AS key"),
        )
        .agg(
            expr(f"bit_or({bitmaps.word_mask_sql('node_id')}) AS mask"),
            expr("min(via_start) AS start"),
            expr(f"if(max(length) > 1, {bounds}, NULL) AS bounds"),
        )
        .groupBy("via_id", "page")
        .agg(
            expr("sort_array(collect_list(struct(key, mask, start, bounds))) AS blocks")
        )
        .selectExpr(
            "via_id",
            "page",
            "blocks.key AS keys",
            "blocks.mask AS masks",
            "blocks.start AS starts",
            "blocks.bounds AS bounds",
            f"{bitmaps.search_strides_sql('blocks')} AS strides",
        )
    )


def _page_count_sql(via_degree: str, n_nodes: int, blocks_per_page: int) -> str:
    return (
        f"ceil(least({via_degree}, {n_nodes // bitmaps.BLOCK + 1}) / {blocks_per_page})"
    )
