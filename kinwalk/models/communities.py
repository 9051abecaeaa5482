"""Detect communities of co-occurring tags with the Louvain method (Blondel et al., J. Stat. Mech. 2008).

Edges are weighted by the number of albums that have both tags. Nodes move in parallel to the community with the
highest modularity gain. A minority selected by hash is skipped in each iteration, so neighbours do not swap
communities indefinitely. Communities then become the nodes of a coarser graph, where they can merge in turn.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kinwalk.operators.cooccurrence import pair_sums
from kinwalk.operators.skew import (
    salted_join_totals,
    add_row_index,
    prepare_for_skew_join,
)
from kinwalk.operators.tag_sets import tag_sizes
from kinwalk.sources.scratch import StagedTable, materialize_and_clean_up, stage

MOVING_PERCENT = 70
MIN_SWEEPS = 4


def tag_communities(
    album_tags: DataFrame, min_gain: float = 0.01, seed: int = 42
) -> DataFrame:
    """Return `(tag, n_albums, community)`, labelling each community with its first tag in sort order.

    Iterations and coarsening levels continue until the modularity gain drops below `min_gain`. A node
    can only join an adjacent community, so disconnected tags are never grouped together.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    return materialize_and_clean_up(
        lambda: _detect_communities(stage(album_tags), min_gain, int(seed))
    )


def _detect_communities(album_tags: DataFrame, min_gain: float, seed: int) -> DataFrame:
    # Every iteration shuffles the edges, so replace tag strings with integer ids assigned in tag order.
    tags = StagedTable(add_row_index(tag_sizes(album_tags), "tag", "node"))
    album_nodes = album_tags.join(tags.lookup(), "tag").selectExpr(
        "album", "node", "1L", "1L"
    )
    cooccurrences = pair_sums(
        stage(album_nodes.toDF("group", "member", "as_src", "as_dst"))
    ).filter("src <> dst")
    pairs = StagedTable(
        _sum_edge_weights(cooccurrences.withColumnRenamed("total", "weight")),
        total="sum(weight)",
    )
    edges = pairs.rows
    total_weight = float(pairs.measures["total"] or 1)
    members = tags.rows
    for level in count():
        assignments, gain = _move_nodes(
            edges,
            tags.lookup().select("node", "tag"),
            total_weight,
            min_gain,
            f"{seed}, {level}",
        )
        members = members.join(assignments, "node", "left").selectExpr(
            "tag", "n_albums", "coalesce(own, node) AS node"
        )
        if gain < min_gain:
            break
        for endpoint in ("src", "dst"):
            edges = (
                edges.join(assignments.toDF(endpoint, "own"), endpoint)
                .withColumn(endpoint, col("own"))
                .drop("own")
            )
        edges = stage(_sum_edge_weights(edges))

    members = stage(members)
    communities = members.groupBy("node").agg(
        expr("min(tag) AS community"), expr("count(1) AS n_members")
    )
    return salted_join_totals(members, communities, "node", "tag").select(
        "tag", "n_albums", "community"
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    """Sum weights per `(src, dst)` edge. Sorting improves compression here and in every later shuffle."""
    aggregated = (
        edges.repartition("dst")
        .groupBy("src", "dst")
        .agg(expr("sum(weight) AS weight"))
    )
    return aggregated.sortWithinPartitions("dst", "src")


def _move_nodes(
    edges: DataFrame, tags: DataFrame, total_weight: float, min_gain: float, seed: str
) -> tuple[DataFrame, float]:
    """Run the local moving phase. Return the best assignment `(node, own)` and its modularity gain over singletons."""
    assignments = (
        edges.groupBy(expr("src AS node"))
        .agg(expr("sum(weight) AS strength"))
        .selectExpr("*", "node AS own")
    )
    assignments = StagedTable(assignments.join(tags, "node")).lookup()
    iterations = []
    scores = []
    while len(iterations) <= MIN_SWEEPS or scores[-1] - scores[-2] >= min_gain:
        iterations.append(
            StagedTable(
                _find_best_communities(assignments, edges, total_weight),
                modularity="coalesce(sum(share), 0)",
            )
        )
        scores.append(round(iterations[-1].measures["modularity"], 9))
        can_move_sql = (
            f"pmod(xxhash64({seed}, {len(iterations)}, tag), 100) < {MOVING_PERCENT}"
        )
        assignments = (
            iterations[-1]
            .lookup()
            .selectExpr(
                "node", "tag", "strength", f"if({can_move_sql}, best, own) AS own"
            )
        )
    return (
        iterations[scores.index(max(scores))].lookup().select("node", "own"),
        max(scores) - scores[0],
    )


def _find_best_communities(
    assignments: DataFrame, edges: DataFrame, total_weight: float
) -> DataFrame:
    """Return each node's `best` community and its contribution (`share`) to the modularity before any move."""
    volumes = assignments.groupBy(expr("own AS group")).agg(
        expr("sum(strength) AS volume"), expr("count(1) AS n_nodes")
    )
    members = assignments.selectExpr("node", "own AS group").join(
        prepare_for_skew_join(volumes, "group"), "group"
    )
    members = members.select("node", *volumes.columns)
    # Attach community volumes to the edges up front, so the remaining steps need only one shuffle by node.
    community_edges = (
        edges.join(members.withColumnRenamed("node", "dst"), "dst")
        .selectExpr(
            "src AS node",
            *volumes.columns,
            "weight",
            "if(src = dst, 0, weight) AS pull",
        )
        .union(members.selectExpr("*", "0L", "0L"))
        .repartition("node")
        .groupBy(members.columns)
        .agg(expr("sum(weight) AS weight"), expr("sum(pull) AS pull"))
    )
    gain_sql = (
        f"pull - strength / {total_weight}D * (volume - if(group = own, strength, 0))"
    )
    # Two singletons that chose each other would just swap communities, so only the one with the higher id may move.
    return (
        community_edges.join(assignments, "node")
        .filter("group <= own OR n_nodes > 1")
        .groupBy("node", "tag", "strength", "own")
        .agg(
            expr(f"max_by(group, struct({gain_sql}, group = own, group)) AS best"),
            expr(
                f"sum(if(group = own, weight - strength / {total_weight}D * volume, 0)) / {total_weight}D AS share"
            ),
        )
    )
