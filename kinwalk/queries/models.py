"""Models trained on the tag graph, with some labels held out for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinwalk.models import communities, embeddings
from kinwalk.models.categories import predict_categories
from kinwalk.models.next_tags import predict_next_tags
from kinwalk.models.relevance import predict_relevance
from kinwalk.operators.diffusion import propagate_categories
from kinwalk.operators.graph import drop_incomplete_edges
from kinwalk.operators.tag_sets import tag_sets
from kinwalk.queries import inputs
from kinwalk.sources.scratch import stage
from kinwalk.sources.tables import read_table

# Models train on events before this cutoff; the rest are held out.
TRAINING_END = "TIMESTAMP '2025-04-16 00:00:00Z'"
# Labeled albums whose ID ends in 0 or 1 are held out as the test set.
FOLD = "CASE WHEN category IS NULL THEN 'unlabelled' WHEN right(album, 1) IN ('0', '1') THEN 'test' ELSE 'train' END"


def category_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate editorial categories through shared tags and return the highest-weighted one per unlabeled album."""
    labels = read_table(spark, data_dir, "album_categories")
    return propagate_categories(inputs.read_export_tag_sets(spark, data_dir), labels)


def tag_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 32-dimensional unit-length embedding for each tag used on at least 5 albums."""
    return embeddings.tag_embeddings(inputs.read_export_tag_sets(spark, data_dir))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tag to a community of co-occurring tags."""
    return communities.tag_communities(inputs.read_export_tag_sets(spark, data_dir))


def missing_tag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 10 approved tags that each album is most likely to receive next."""
    train_edges = drop_incomplete_edges(inputs.taggings(spark, data_dir)).filter(
        f"received_at < {TRAINING_END}"
    )
    approved_edges = train_edges.join(
        read_table(spark, data_dir, "tag_vocabulary"), "tag", "left_semi"
    )
    return predict_next_tags(tag_sets(approved_edges))


def pair_relevance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the rater labels the pair as similar for each held-out judgment."""
    judgments = read_table(spark, data_dir, "pair_judgments")
    train_judgments = judgments.filter(f"judged_at < {TRAINING_END}")
    test_pairs = judgments.filter(f"judged_at >= {TRAINING_END}").select(
        "judgment_id", "album_a", "album_b"
    )
    return predict_relevance(
        train_judgments, test_pairs, inputs.read_export_tag_sets(spark, data_dir)
    ).drop("album_a", "album_b")


def album_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each tagged album and report its fold (train, test or unlabelled)."""
    labels = read_table(spark, data_dir, "album_categories")
    predictions = predict_categories(
        stage(inputs.read_export_tag_sets(spark, data_dir)),
        labels.filter(f"{FOLD} = 'train'"),
    )
    return predictions.join(labels, "album", "left").selectExpr(
        "album", f"{FOLD} AS fold", "predicted"
    )
