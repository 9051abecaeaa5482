"""Queries that compute single random walk steps and full walk forests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinwalk.operators.graph import orient
from kinwalk.operators.walk import WalkSettings, advance_roots, build_forest
from kinwalk.operators.walk_index import BOTH_HOPS, FIRST_HOP
from kinwalk.queries import inputs
from kinwalk.sources.forest_store import StepWriter, save_forest
from kinwalk.sources.scratch import make_unique_path

# Differs from the seeds used to build forests, so an additional step is independent of the stored steps.
FRESH_SEED = 7


def random_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first random walk step from every album in the edge log, for each of 10 trees."""
    graph = orient(inputs.taggings(spark, data_dir), "album")
    return build_forest(graph, WalkSettings(max_depth=1)).steps.drop("depth")


def avoiding_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance every root of the stored forest by one self-avoiding step on the current export."""
    graph = orient(inputs.read_export_edges(spark, data_dir), "album")
    return advance_roots(inputs.load_stored_forest(spark, data_dir), graph, FRESH_SEED)


def album_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the steps of a 10-tree album forest on the export; duplicate edges weight both hops."""
    return _build_and_store(
        inputs.read_export_edges(spark, data_dir), "album", WalkSettings(), BOTH_HOPS
    )


def album_forest_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the steps of a 10-tree album forest on the edge log; duplicates weight only the first hop."""
    return _build_and_store(
        inputs.taggings(spark, data_dir), "album", WalkSettings(), FIRST_HOP
    )


def tag_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the steps of a 20-tree tag forest on the export, with a maximum depth of 20."""
    return _build_and_store(
        inputs.read_export_edges(spark, data_dir),
        "tag",
        WalkSettings(20, 20),
        BOTH_HOPS,
    )


def _build_and_store(
    edges: DataFrame, side: str, settings: WalkSettings, repeats: str
) -> DataFrame:
    forest_path = make_unique_path(edges.sparkSession, "forest")
    writer = StepWriter(forest_path)
    forest = build_forest(orient(edges, side), settings, repeats, writer)
    return save_forest(
        forest, forest_path, side, writer, seed=settings.seed, repeats=repeats
    ).steps
