"""Profiling for a large `(album, tag)` edge log: hub tags, degree skew and spelling variants."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from kinwalk.functions.spelling import normalize_tag
from kinwalk.functions.times import utc_day
from kinwalk.operators.graph import drop_incomplete_edges
from kinwalk.operators.skew import top_n_per_group
from kinwalk.operators.tag_sets import tag_sets, tag_sizes

# 2^14 registers give a 0.8% standard error. A sketch takes at most 16 kB, and far less for a rare tag.
HLL_LG_CONFIG_K = 14


def find_spelling_variants(edge_log: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return `(tag, approved, n_edges, n_albums)` for tags that match the vocabulary only after normalization."""
    approved_tags = (
        vocabulary.select("tag", normalize_tag("tag").alias("plain"))
        .groupBy("plain")
        .agg(expr("min(tag) AS approved"))
    )
    return (
        drop_incomplete_edges(edge_log)
        .join(vocabulary, "tag", "left_anti")
        .groupBy("tag")
        .agg(expr("count(1) AS n_edges"), expr("count(DISTINCT album) AS n_albums"))
        # A non-nullable join key stops the optimizer from adding a null filter that runs the Python UDF again.
        .withColumn("plain", coalesce(normalize_tag("tag"), lit("")))
        .join(approved_tags, "plain")
        .select("tag", "approved", "n_edges", "n_albums")
    )


def sample_hub_edges(edge_log: DataFrame, size: int = 100, seed: int = 42) -> DataFrame:
    """Sample up to `size` albums per tag uniformly, returning `(tag, n_albums, albums, weight)`.

    Selects the albums with the smallest hashes, salted by tag. `weight` is each album's sampling weight.
    """
    album_tags = tag_sets(drop_incomplete_edges(edge_log))
    sampled = top_n_per_group(
        album_tags, ["tag"], f"xxhash64({int(seed)}, tag, album), album", size
    )
    samples = sampled.groupBy("tag").agg(
        expr("sort_array(collect_list(album)) AS albums")
    )
    return samples.join(tag_sizes(album_tags), "tag").selectExpr(
        "tag", "n_albums", "albums", "n_albums / size(albums) AS weight"
    )


def build_daily_reach_sketches(edge_log: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of `albums` and `listeners` per `tag` and UTC arrival `day`."""
    # Hash the album ids because the sketch ignores empty strings, which are valid ids here.
    return (
        drop_incomplete_edges(edge_log)
        .groupBy("tag", utc_day("received_at").alias("day"))
        .agg(
            expr(f"hll_sketch_agg(xxhash64(album), {HLL_LG_CONFIG_K}) AS albums"),
            expr(f"hll_sketch_agg(listener_id, {HLL_LG_CONFIG_K}) AS listeners"),
        )
    )


def estimate_tag_reach(
    sketches: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Estimate each tag's `n_albums` and `n_listeners` over a date range by merging the daily sketches."""
    if first_day:
        sketches = sketches.filter(col("day") >= first_day)
    if last_day:
        sketches = sketches.filter(col("day") <= last_day)
    return sketches.groupBy("tag").agg(
        expr("hll_sketch_estimate(hll_union_agg(albums)) AS n_albums"),
        expr("hll_sketch_estimate(hll_union_agg(listeners)) AS n_listeners"),
    )


def find_hub_tags(edge_log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return `(tag, degree)` for all tags with at least `min_share` of the edges, and none below half that share.

    Uses a single-pass frequent-items sketch whose size depends on `min_share`, not on the data volume.
    """
    # The sketch's error is at most 3.5 / sketch_size of all edges; keep it within a quarter of min_share.
    sketch_size = math.ceil(3.5 / (min_share / 4))
    summary = drop_incomplete_edges(edge_log).selectExpr(
        "count(1) AS n_edges",
        f"approx_top_k(tag, {math.ceil(2 / min_share)}, {sketch_size}) AS hubs",
    )
    return (
        summary.selectExpr("n_edges", "inline(hubs) AS (tag, degree)")
        .filter(f"degree >= {0.75 * min_share}D * n_edges")
        .drop("n_edges")
    )


def estimate_degree_quantiles(
    edge_log: DataFrame,
    per_mille: tuple[int, ...] = (500, 900, 990, 999),
    accuracy: int = 20_000,
) -> DataFrame:
    """Estimate quantiles as `(side, per_mille, degree)`, with a relative rank error of at most 1 / `accuracy`."""
    quantiles_sql = ", ".join(f"{value / 1000}D" for value in per_mille)
    return (
        drop_incomplete_edges(edge_log)
        .selectExpr("stack(2, 'album', album, 'tag', tag) AS (side, node)")
        .groupBy("side", "node")
        .count()
        .groupBy("side")
        .agg(
            expr(
                f"percentile_approx(count, array({quantiles_sql}), {accuracy}) AS degrees"
            )
        )
        .withColumn("per_mille", lit(list(per_mille)))
        .selectExpr(
            "side", "inline(arrays_zip(per_mille, degrees)) AS (per_mille, degree)"
        )
    )
