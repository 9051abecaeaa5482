"""Load the site's source tables in the formats the operators expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinwalk.operators.forest import Forest
from kinwalk.operators.forest_index import IndexedForest, has_index, index_forest
from kinwalk.operators.graph import parse_edges
from kinwalk.operators.tag_sets import tag_sets
from kinwalk.sources.keyed_table import LAYOUT
from kinwalk.sources.scratch import ScratchDir, get_shared_root
from kinwalk.sources.tables import read_table, get_table_version
from kinwalk.sources.text import write_lines


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "album_tag_lines")


def read_export_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_edges(read_export_lines(spark, data_dir))


def read_export_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_sets(read_export_edges(spark, data_dir))


def write_export_files(spark: SparkSession, data_dir: str) -> ScratchDir:
    """Write the export lines unchanged to text files in a scratch directory."""
    scratch_dir = ScratchDir(spark, "export")
    write_lines(read_export_lines(spark, data_dir), scratch_dir.path, append=True)
    return scratch_dir


def taggings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taggings")


def read_stored_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "walk_links")


def load_stored_forest(spark: SparkSession, data_dir: str) -> Forest:
    return Forest.from_links(read_stored_links(spark, data_dir))


def load_indexed_forest(spark: SparkSession, data_dir: str) -> IndexedForest:
    """Load the stored forest from its index, which is built once per table version and cached in the shared directory."""
    path = f"{get_shared_root(spark)}/kinwalk-index-{LAYOUT}-{get_table_version(spark, data_dir, 'walk_links')}"
    return (
        IndexedForest(spark, path)
        if has_index(spark, path)
        else index_forest(load_stored_forest(spark, data_dir), path)
    )
