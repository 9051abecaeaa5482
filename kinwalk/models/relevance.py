"""Predict the probability that raters judge two albums similar, using logistic regression on tag-graph features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, lit

from kinwalk.models.embeddings import album_vectors, tag_vectors
from kinwalk.operators.tag_sets import shared_tags, with_set_sizes
from kinwalk.sources.scratch import stage

FEATURES = {
    "overlap": "sqrt(coalesce(n_shared / (n_src + n_dst - n_shared), 0))",
    "shares_a_tag": "double(n_shared IS NOT NULL)",
    "closeness": "coalesce(aggregate(zip_with(src_mass, dst_mass, (a, b) -> a * b), 0D, (s, x) -> s + x), 0)",
    "lacks_tags": "double(least(n_src, n_dst) = 0)",
}
_CANONICAL_PAIR_EXPRS = [
    "least(album_a, album_b) AS src",
    "greatest(album_a, album_b) AS dst",
]


def pair_features(pairs: DataFrame, album_tags: DataFrame) -> DataFrame:
    """Compute `FEATURES` for distinct `(src, dst)` pairs. `closeness` captures related tags as well as shared ones."""
    album_tags = stage(album_tags)
    pair_sizes = stage(with_set_sizes(pairs, album_tags))
    shared_counts = (
        shared_tags(pair_sizes, album_tags)
        .groupBy("src", "dst")
        .agg(expr("count(1) AS n_shared"))
    )
    vectors = stage(
        album_vectors(album_tags, stage(tag_vectors(album_tags))).drop("band")
    )
    enriched = pair_sizes.join(shared_counts, ["src", "dst"], "left")
    for endpoint in ("src", "dst"):
        enriched = enriched.join(
            vectors.toDF(endpoint, f"{endpoint}_mass"), endpoint, "left"
        )
    return enriched.selectExpr(
        "src", "dst", *(f"{sql} AS {name}" for name, sql in FEATURES.items())
    )


def predict_relevance(
    training: DataFrame,
    queries: DataFrame,
    album_tags: DataFrame,
    reg_param: float = 0.02,
) -> DataFrame:
    """Learn from `training(album_a, album_b, is_similar)` and add `probability` to the rows of `asked`.

    Rows without both albums are left out, and the order of the two makes no difference. Unless both
    verdicts occur in training, every pair gets the training share (a half without any verdict).
    """
    has_both_albums = "album_a IS NOT NULL AND album_b IS NOT NULL"
    labels = training.filter(f"{has_both_albums} AND is_similar IS NOT NULL")
    labels = labels.selectExpr(*_CANONICAL_PAIR_EXPRS, "double(is_similar) AS label")
    query_pairs = queries.filter(has_both_albums).selectExpr(
        "*", *_CANONICAL_PAIR_EXPRS
    )
    positive_rate = labels.selectExpr("avg(label)").first()[0]
    if positive_rate in (None, 0.0, 1.0):
        return queries.filter(has_both_albums).withColumn(
            "probability", lit(0.5 if positive_rate is None else positive_rate)
        )

    pairs = (
        labels.select("src", "dst").union(query_pairs.select("src", "dst")).distinct()
    )
    features = stage(pair_features(pairs, album_tags))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = assembler.transform(labels.join(features, ["src", "dst"]))
    model = LogisticRegression(regParam=reg_param, tol=1e-4).fit(examples)
    terms = (
        col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)
    )
    probability = 1 / (1 + exp(-sum(terms, model.intercept)))
    return query_pairs.join(features, ["src", "dst"]).select(
        *queries.columns, probability.alias("probability")
    )
