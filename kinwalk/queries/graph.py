"""Queries for export parsing and validation, graph indexes and graph structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinwalk.functions.tag_lines import tag_fields
from kinwalk.operators import connectivity, graph, tag_sets
from kinwalk.plans.catalog_store import sort_export
from kinwalk.queries import inputs
from kinwalk.sources.scratch import make_unique_path
from kinwalk.sources.tables import write_table
from kinwalk.sources.text import read_lines


def read_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the export files into an album and its tags, without and with trailing empty fields."""
    parsed = graph.parse_tag_lists(
        read_lines(spark, inputs.write_export_files(spark, data_dir).path)
    )
    return parsed.select(
        "album", "tags", tag_fields("line", keep_trailing_empty=True).alias("all_tags")
    )


def validate_tag_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's status and data quality issues, read back from the valid and quarantine tables."""
    valid, quarantined = sort_export(
        inputs.read_export_lines(spark, data_dir),
        make_unique_path(spark, "checked-export"),
    )
    report_columns = [
        "line_id",
        "status",
        "n_tags",
        "n_empty",
        "n_repeats",
        "album_repeated",
    ]
    return valid.select(report_columns).union(quarantined.select(report_columns))


def album_tag_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as an edge table with one row per tag field and return the table."""
    return write_table(
        inputs.read_export_edges(spark, data_dir), make_unique_path(spark, "edges")
    )


def album_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each album's sorted adjacency list from the tags on all its lines."""
    return graph.album_adjacency(
        graph.parse_valid_tag_lists(inputs.read_export_lines(spark, data_dir))
    )


def tag_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each listener tag's albums by position so that uniform sampling takes a single lookup."""
    return graph.inverted_index(inputs.taggings(spark, data_dir))


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's lines, albums, tags and edges under strict and lenient parsing."""
    lines = inputs.read_export_lines(spark, data_dir)
    strict_counts = graph.graph_counts(graph.parse_valid_tag_lists(lines))
    lenient_counts = graph.graph_counts(
        graph.parse_valid_tag_lists(lines, lenient=True)
    )
    return strict_counts.selectExpr("'strict' AS reading", "*").union(
        lenient_counts.selectExpr("'lenient'", "*")
    )


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree and distinct neighbor count of each album and tag in the edge log."""
    return graph.compute_degrees_by_side(inputs.taggings(spark, data_dir))


def top_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's top 100 albums and top 100 tags by degree."""
    edges = inputs.read_export_edges(spark, data_dir)
    albums, tags = (
        graph.top_by_degree(graph.orient(edges, side)).selectExpr(
            f"'{side}' AS side", "*"
        )
        for side in graph.SIDES
    )
    return albums.union(tags)


def identical_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find albums whose tag set is identical to another album's."""
    return tag_sets.identical_tag_sets(inputs.read_export_tag_sets(spark, data_dir))


def near_duplicate_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of distinct tag sets with a Jaccard similarity of at least 0.8."""
    return tag_sets.near_duplicate_tag_sets(
        inputs.read_export_tag_sets(spark, data_dir)
    )


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each album and tag with its connected component. Walks never cross components."""
    return connectivity.graph_components(inputs.read_export_edges(spark, data_dir))


def dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 3-core by iteratively removing albums and tags with fewer than 3 neighbors."""
    return connectivity.k_core(inputs.read_export_tag_sets(spark, data_dir))
