"""Queries on the structure of the stored forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinwalk.operators import forest
from kinwalk.queries import inputs


def merge_walkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each internal node with its children (the walkers that merged there) and its parent album."""
    return forest.merge_walkers(inputs.read_stored_links(spark, data_dir))


def visited_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merged walker's visited set: the albums in its subtree with their occurrence counts."""
    return forest.visited_sets(inputs.load_stored_forest(spark, data_dir))


def forest_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tree's height and its node, leaf, root and link counts."""
    return forest.forest_sizes(inputs.read_stored_links(spark, data_dir))


def ancestor_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path from each leaf to its root, one row per depth."""
    return forest.ancestor_paths(inputs.load_stored_forest(spark, data_dir))


def subtree_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf albums in each internal node's subtree."""
    return forest.subtree_leaves(inputs.load_stored_forest(spark, data_dir))


def forest_lookup_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored index entry for each node on a path: its root and its range of that root's leaves."""
    return inputs.load_indexed_forest(spark, data_dir).labels


def forest_level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize walker merges, terminations and new pairs at each depth to help tune the maximum depth."""
    return forest.compute_level_profile(inputs.load_stored_forest(spark, data_dir))
