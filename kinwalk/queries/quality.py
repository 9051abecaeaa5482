"""Evaluation of the stored forest's neighbor lists, for tuning parameters and explaining results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinwalk.operators import evaluation
from kinwalk.operators.neighbors import top_k_similar
from kinwalk.queries import inputs
from kinwalk.sources.tables import read_table


def explain_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meeting count, minimum meeting depth and currently shared tags for each top-10 pair."""
    return evaluation.explain_neighbors(
        inputs.load_stored_forest(spark, data_dir),
        inputs.read_export_tag_sets(spark, data_dir),
    )


def score_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard error of each top-10 score to distinguish reliable neighbors from sampling noise."""
    return evaluation.score_standard_errors(inputs.load_stored_forest(spark, data_dir))


def list_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between each album's top-10 lists from even- and odd-numbered trees."""
    return evaluation.compute_list_stability(inputs.load_stored_forest(spark, data_dir))


def forest_budget_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall of the full forest's top-10 lists using 2, 5 or 10 trees of depth 1, 5 or 10."""
    return evaluation.run_budget_sweep(inputs.load_stored_forest(spark, data_dir))


def decay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each album's top 10 neighbors with decay factors of 60, 80 and 90 percent."""
    return evaluation.run_decay_sweep(inputs.load_stored_forest(spark, data_dir))


def judged_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at k = 1, 5, 10 and 50 against rater judgments."""
    judgments = read_table(spark, data_dir, "pair_judgments")
    return evaluation.compute_precision_recall(
        inputs.load_stored_forest(spark, data_dir), judgments
    )


def neighbor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each album's appearances in other albums' top-10 lists to find overexposed or never-shown albums."""
    forest = inputs.load_stored_forest(spark, data_dir)
    return evaluation.compute_neighbor_exposure(
        top_k_similar(forest, 10), forest.leaves
    )
