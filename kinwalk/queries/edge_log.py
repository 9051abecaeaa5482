"""Profiling queries for the listener tagging edge log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinwalk.operators import edge_log
from kinwalk.queries import inputs
from kinwalk.sources.scratch import make_unique_path
from kinwalk.sources.tables import read_table, write_table


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags in use that differ from an approved tag only in case, whitespace padding or Unicode form."""
    vocabulary = read_table(spark, data_dir, "tag_vocabulary")
    return edge_log.find_spelling_variants(inputs.taggings(spark, data_dir), vocabulary)


def sample_hub_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly downsample each tag to 100 albums, with a sampling weight that recovers its original size."""
    return edge_log.sample_hub_edges(inputs.taggings(spark, data_dir))


def approx_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct album and listener counts per tag from stored daily sketches."""
    sketches = edge_log.build_daily_reach_sketches(inputs.taggings(spark, data_dir))
    return edge_log.estimate_tag_reach(
        write_table(
            sketches.sortWithinPartitions("day"), make_unique_path(spark, "reach")
        )
    )


def approx_popular_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter tags (at least 0.2% of all edges) in a single pass with fixed memory."""
    return edge_log.find_hub_tags(inputs.taggings(spark, data_dir))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of album and tag degrees to measure skew."""
    return edge_log.estimate_degree_quantiles(inputs.taggings(spark, data_dir))
