"""Graph connectivity: connected components, reachability and k-cores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinwalk.functions.local_components import local_leaders
from kinwalk.functions.weights import Scoring
from kinwalk.operators.forest import Forest
from kinwalk.operators.graph import SIDES, compute_degrees_by_side
from kinwalk.operators.root_groups import RootGroups
from kinwalk.operators.scores import build_weights
from kinwalk.operators.skew import salted_join_totals, prepare_for_skew_join
from kinwalk.operators.wide_nodes import WideNodes
from kinwalk.sources.scratch import StagedTable, materialize_and_clean_up, stage

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(vertex, leader)` for each endpoint of `edges(a, b)`. Vertices in a component share a leader.

    Each pass assigns new random priorities to the vertices. Every task finds the components of its own
    partition, each vertex picks the best candidate leader across tasks, and the vertex-candidate pairs,
    relabelled with the selected leaders, become the next edges. A task therefore emits only one row per hub.
    Each pass eliminates a constant fraction of the vertices, so even a long chain takes O(log n) passes.
    """
    return materialize_and_clean_up(lambda: _contract(edges))


def _contract(edges: DataFrame) -> DataFrame:
    vertex_type = edges.schema["a"].dataType.simpleString()
    remaining = StagedTable(edges)
    leader_mappings = []
    while remaining.count or not leader_mappings:
        priorities = [
            f"xxhash64({len(leader_mappings)}, {endpoint}) AS {endpoint}_priority"
            for endpoint in "ab"
        ]
        n_tasks = remaining.count // EDGES_PER_TASK + 1
        coalesced = remaining.rows.coalesce(n_tasks).selectExpr("a", "b", *priorities)
        candidates = StagedTable(
            coalesced.mapInArrow(
                local_leaders,
                f"vertex {vertex_type}, priority bigint, leader {vertex_type}",
            )
        )
        remaining.discard()
        best_leader = expr("min_by(leader, priority) AS leader")
        selected = StagedTable(
            candidates.rows.coalesce(n_tasks).groupBy("vertex").agg(best_leader)
        )
        leader_mappings.append(selected.rows)
        if selected.count == candidates.count:
            break
        contracted = candidates.rows.selectExpr("vertex AS a", "leader AS b")
        for endpoint in "ab":
            contracted = contracted.join(
                selected.rows.toDF(endpoint, f"{endpoint}_leader"), endpoint
            )
        contracted = contracted.selectExpr(
            "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
        )
        remaining = StagedTable(contracted.filter("a <> b").distinct())
        candidates.discard()

    leaders = leader_mappings.pop()
    while leader_mappings:
        resolved = leader_mappings.pop().join(
            leaders.toDF("leader", "final"), "leader", "left"
        )
        leaders = resolved.selectExpr("vertex", "coalesce(final, leader) AS leader")
    return leaders


def graph_components(edges: DataFrame) -> DataFrame:
    """Return `(side, node, component, n_albums, n_tags)`, labelling each component with its smallest album id."""
    members = connected_components(
        edges.selectExpr("'a' || album AS a", "'t' || tag AS b")
    ).selectExpr(
        "if(startswith(vertex, 'a'), 'album', 'tag') AS side",
        "substr(vertex, 2) AS node",
        "leader",
    )
    components = members.groupBy("leader").agg(
        expr("min(node) FILTER (WHERE side = 'album') AS component"),
        expr("count_if(side = 'album') AS n_albums"),
        expr("count_if(side = 'tag') AS n_tags"),
        expr("count(1) AS n_members"),
    )
    return salted_join_totals(members, components, "leader", "node").drop(
        "leader", "n_members"
    )


def similarity_clusters(
    forest: Forest, min_score: float = 0.2, decay: float = 0.8
) -> DataFrame:
    """Cluster leaves by single linkage on scores of at least `min_score`. Return `(album, first_album, n_albums)`."""
    weights = build_weights(forest, Scoring(decay))
    groups = RootGroups(forest)
    min_weight = max(weights.least_weight(min_score), 1)
    strong_edges = groups.partners(weights, min_weight=min_weight).selectExpr(
        "src", "explode(partners.dst) AS dst"
    )
    if groups.crowded is not None:
        strong_edges = strong_edges.union(
            WideNodes(forest, weights).strong_links(groups.crowded, min_weight)
        )
    leaders = connected_components(strong_edges.selectExpr("src AS a", "dst AS b"))
    members = stage(
        forest.leaves.toDF("vertex")
        .join(leaders, "vertex", "left")
        .selectExpr("vertex AS album", "coalesce(leader, vertex) AS leader")
    )
    clusters = members.groupBy("leader").agg(
        expr("min(album) AS first_album"), expr("count(1) AS n_members")
    )
    return salted_join_totals(members, clusters, "leader", "album").selectExpr(
        "album", "first_album", "n_members AS n_albums"
    )


def k_core(album_tags: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return `(side, node, core_degree)` for the largest subgraph in which every degree is at least `min_degree`.

    Low-degree vertices are pruned repeatedly until none remain. Each pass stages only the remaining edges.
    """
    core = StagedTable(album_tags)
    while core.count:
        remaining_edges = core.rows
        for side in SIDES:
            low_degree_nodes = (
                remaining_edges.groupBy(side)
                .count()
                .filter(f"count < {min_degree}")
                .drop("count")
            )
            remaining_edges = remaining_edges.join(
                prepare_for_skew_join(low_degree_nodes, side), side, "left_anti"
            )
        previous = core
        core = StagedTable(remaining_edges)
        previous.discard()
        if core.count == previous.count:
            break
    return compute_degrees_by_side(core.rows).selectExpr(
        "side", "node", "n_vias AS core_degree"
    )


def find_reachable_nodes(
    graph: DataFrame, sources: DataFrame, n_steps: int
) -> DataFrame:
    """Return `(node, distance)` for nodes within `n_steps` steps of `sources`, using breadth-first search.

    Only edges of unvisited nodes are joined on `via`, so the edges of hubs are filtered out early.
    """
    visited = StagedTable(sources.selectExpr("node", "0 AS distance"))
    for distance in range(1, n_steps + 1):
        frontier = visited.lookup().filter(f"distance = {distance - 1}")
        with StagedTable(
            graph.join(frontier, "node", "left_semi").select("via").distinct()
        ) as vias:
            unvisited_edges = graph.join(visited.lookup(), "node", "left_anti")
            new_nodes = unvisited_edges.join(
                vias.lookup(), "via", "left_semi"
            ).selectExpr("node", f"{distance}")
            min_distances = (
                visited.rows.union(new_nodes)
                .groupBy("node")
                .agg(expr("min(distance) AS distance"))
            )
            previous, visited = visited, StagedTable(min_distances)
        previous.discard()
        if visited.count == previous.count:
            break
    return visited.rows
