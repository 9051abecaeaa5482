"""Dense similarity matrices for a small set of popular nodes `(rank, node)`, such as `top_by_degree` returns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kinwalk.functions.weights import Scoring
from kinwalk.operators.forest import Forest
from kinwalk.operators.scores import similarity_scores
from kinwalk.sources.scratch import stage


def build_dense_matrix(popular_nodes: DataFrame, scores: DataFrame) -> DataFrame:
    """Return `(src, dst, cell, score)` for every ordered pair of popular nodes, filling missing scores with 0.

    `cell` is the rank of `dst`. The output size depends on the number of popular nodes, not on the data volume.
    """
    cells = popular_nodes.selectExpr(
        "node AS src", "max(rank) OVER () AS n"
    ).selectExpr("src", "explode(sequence(1, n)) AS cell")
    return (
        cells.join(popular_nodes.selectExpr("rank AS cell", "node AS dst"), "cell")
        .join(scores, ["src", "dst"], "left")
        .selectExpr("src", "dst", "cell", "coalesce(score, 0D) AS score")
    )


def popular_similarity_matrix(
    forest: Forest, popular_nodes: DataFrame, scoring: Scoring = Scoring()
) -> DataFrame:
    """Score every pair of popular nodes, regardless of its rank in the neighbor lists."""
    popular_nodes = stage(popular_nodes)
    return build_dense_matrix(
        popular_nodes, similarity_scores(forest.only(popular_nodes), scoring)
    )
