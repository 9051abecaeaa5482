"""Predict album categories from tags with naive Bayes, stored as a table to scale to any number of tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from kinwalk.operators.skew import prepare_for_skew_join
from kinwalk.sources.scratch import StagedTable, stage

# Sum logarithms in fixed point so that identical tag sets get identical totals regardless of summation order.
FIXED_POINT_SCALE = 10**6


def predict_categories(
    album_tags: DataFrame, labels: DataFrame, smoothing: float = 4.0
) -> DataFrame:
    """Train on `labels(album, category)` and return `(album, predicted)` for every album in `album_tags`.

    Each tag gets `smoothing` pseudo-counts, distributed by each category's share of the labelled edges.
    Unseen tag-category pairs then contribute nothing, which keeps the model sparse. Albums without
    evidence fall back to the most frequent category. The prediction is null only if nothing is labelled.
    """
    labelled_edges = stage(
        album_tags.join(
            labels.filter("category IS NOT NULL").select("album", "category"), "album"
        )
    )
    categories = StagedTable(
        labelled_edges.groupBy("category").agg(
            expr("count(DISTINCT album) AS n_albums"), expr("count(1) AS n_edges")
        ),
        all_edges="coalesce(sum(n_edges), 1)",
        most_frequent="min_by(category, struct(-n_albums, category))",
    )
    pseudo_count_sql = f"{smoothing}D * n_edges / {categories.measures['all_edges']}"
    tag_weights = (
        labelled_edges.groupBy("tag", "category")
        .count()
        .join(categories.rows, "category")
        .selectExpr(
            "tag",
            "category",
            f"bigint({FIXED_POINT_SCALE} * log1p(count / ({pseudo_count_sql}))) AS weight",
        )
    )
    fallback = lit(categories.measures["most_frequent"]).cast("string")
    score_sql = f"weight + bigint({FIXED_POINT_SCALE} * ln(n_albums))"
    return (
        album_tags.join(prepare_for_skew_join(tag_weights, "tag"), "tag")
        .select("album", "category", "weight")
        .union(album_tags.select("album", fallback, lit(0)))
        .groupBy("album", "category")
        .agg(expr("sum(weight) AS weight"))
        .join(categories.rows, "category", "left")
        .groupBy("album")
        .agg(expr(f"min_by(category, struct(-({score_sql}), category)) AS predicted"))
    )
