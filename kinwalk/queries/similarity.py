"""Similarity scoring, neighbor list and serving queries on the stored forest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from kinwalk.functions.weights import EVERY_MEETING, Scoring
from kinwalk.operators import connectivity, graph, matrix, neighbors, scores, serving
from kinwalk.queries import inputs
from kinwalk.sources import text
from kinwalk.sources.scratch import make_unique_path, stage
from kinwalk.sources.tables import read_table


def first_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first meeting node and depth for each ordered album pair in each tree where their walks meet."""
    return scores.first_meetings(inputs.load_stored_forest(spark, data_dir))


def similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity score of each album pair whose walks meet."""
    return scores.similarity_scores(inputs.load_stored_forest(spark, data_dir)).drop(
        "weight"
    )


def cumulative_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pair scores, including self-pairs, accumulated over every depth where the walks share a node."""
    forest = inputs.load_stored_forest(spark, data_dir)
    return scores.similarity_scores(forest, Scoring(meeting=EVERY_MEETING)).drop(
        "weight"
    )


def top_k_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each album's 50 most similar albums, or one null-padded row if it has no neighbors."""
    return neighbors.top_k_similar(
        inputs.load_stored_forest(spark, data_dir), 50, keep_empty=True
    ).drop("weight")


def approx_top_k_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top-10 lists without scanning wide subtrees; each entry has at least 95% of the best score for its rank."""
    return neighbors.top_k_similar(
        inputs.load_stored_forest(spark, data_dir), 10, tolerance=0.05
    ).drop("weight")


def answer_similar_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked neighbors for each distinct request, or one null-padded row if there are none."""
    requests = read_table(spark, data_dir, "similar_requests").select(
        "request_id", "album", "list_size"
    )
    return serving.explode_answers(
        serving.answer_requests(
            inputs.load_indexed_forest(spark, data_dir), requests.distinct()
        )
    )


def similar_to_one_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the most requested leaf album's neighbors using index range scans.

    Return the top 50 by first-meeting score and the top 10 by cumulative score.
    """
    forest = inputs.load_indexed_forest(spark, data_dir)
    requests = (
        read_table(spark, data_dir, "similar_requests")
        .selectExpr("album AS node", "request_id")
        .distinct()
    )
    request_counts = forest.leaves.join(
        requests.groupBy("node").count(), "node", "left"
    )
    album_ids = [
        row.node
        for row in request_counts.orderBy(desc_nulls_last("count"), "node").take(1)
    ]
    first_meeting, cumulative = (
        neighbors.neighbors_of(forest, album_ids, k, scoring).selectExpr(
            f"'{name}' AS scoring", "*"
        )
        for name, k, scoring in (
            ("first", 50, Scoring()),
            ("cumulative", 10, Scoring(meeting=EVERY_MEETING)),
        )
    )
    return first_meeting.union(cumulative)


def score_given_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each judged pair and count the trees in which its walks meet."""
    pairs = read_table(spark, data_dir, "pair_judgments").selectExpr(
        "judgment_id", "album_a AS src", "album_b AS dst"
    )
    return scores.score_pairs(inputs.load_stored_forest(spark, data_dir), pairs).drop(
        "src", "dst"
    )


def popular_similarity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the similarity matrix of the 100 most tagged leaf albums as text and read it back."""
    forest = inputs.load_stored_forest(spark, data_dir)
    output_dir = make_unique_path(spark, "matrix")
    degrees = graph.degrees(
        graph.orient(inputs.read_export_edges(spark, data_dir), "album")
    )
    popular_albums = graph.top_n_by_degree(
        forest.leaves.join(degrees, "node", "left").fillna(0)
    )
    text.write_similarity_matrix(
        matrix.popular_similarity_matrix(forest, popular_albums), output_dir
    )
    return text.read_similarity_matrix(spark, output_dir)


def write_neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top-10 neighbor lists in each line style and read them back."""
    neighbor_lists = stage(
        neighbors.neighbor_lists(inputs.load_stored_forest(spark, data_dir), 10)
    )
    output_dir = make_unique_path(spark, "lists")
    output_dfs = []
    for style in text.LINE_STYLES:
        text.write_neighbor_lists(neighbor_lists, f"{output_dir}/{style}", style)
        output_dfs.append(
            text.read_lines(spark, f"{output_dir}/{style}").selectExpr(
                f"'{style}' AS style", "line"
            )
        )
    return reduce(DataFrame.union, output_dfs)


def suggest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest 5 new tags for each leaf album, tagged or not, ranked by support from its top 10 neighbors."""
    return serving.suggest_tags(
        inputs.load_stored_forest(spark, data_dir),
        inputs.read_export_tag_sets(spark, data_dir),
    )


def recommend_for_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 albums per listener, ranked by total similarity to the albums they have tagged."""
    return serving.recommend(
        inputs.load_stored_forest(spark, data_dir), inputs.taggings(spark, data_dir)
    )


def similarity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster albums into connected components, linking pairs that score at least 0.2."""
    return connectivity.similarity_clusters(inputs.load_stored_forest(spark, data_dir))
