"""Low-dimensional tag and album embeddings for comparison by cosine similarity.

Each album is initialized with a random vector, and vectors are then averaged alternately over tags and albums.
The result is a random projection of each tag's short random-walk distribution (Chen et al., "Fast and
Accurate Network Embeddings via Very Sparse Random Projection", CIKM 2019). This takes a fixed number
of passes over the edges, generates no pairs, and keeps the model distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kinwalk.operators.diffusion import compute_flows, aggregate_flows
from kinwalk.operators.skew import prepare_for_skew_join
from kinwalk.operators.tag_sets import tag_sizes
from kinwalk.sources.scratch import stage


def tag_vectors(
    album_tags: DataFrame, dimensions: int = 32, n_steps: int = 1, seed: int = 42
) -> DataFrame:
    """Return a mass table with a unit vector for every tag."""
    random_vector_sql = ", ".join(
        f"hash({int(seed)}, album, {i}) / {2**31}D" for i in range(dimensions)
    )
    initial_flows = album_tags.selectExpr(
        "tag AS vertex",
        "0 AS band",
        f"array({random_vector_sql}) AS mass",
        "1D AS share",
    )
    tag_masses = _normalize_vectors(aggregate_flows(initial_flows, dimensions))
    to_tags = album_tags.selectExpr("album AS origin", "tag AS vertex", "1D AS share")
    for _ in range(n_steps):
        album_masses = prepare_for_skew_join(
            album_vectors(album_tags, stage(tag_masses), dimensions), "vertex"
        )
        tag_masses = _normalize_vectors(
            aggregate_flows(compute_flows(album_masses, to_tags), dimensions)
        )
    return tag_masses


def album_vectors(
    album_tags: DataFrame, tag_masses: DataFrame, dimensions: int = 32
) -> DataFrame:
    """Return a mass table with each album's mean tag vector, normalized to unit length."""
    to_albums = album_tags.selectExpr("tag AS origin", "album AS vertex", "1D AS share")
    return _normalize_vectors(
        aggregate_flows(compute_flows(tag_masses, to_albums), dimensions)
    )


def tag_embeddings(
    album_tags: DataFrame, dimensions: int = 32, min_albums: int = 5, seed: int = 42
) -> DataFrame:
    """Return `(tag, n_albums, embedding)` for tags on at least `min_albums` albums. Rarer tags still contribute."""
    album_tags = stage(album_tags)
    vectors = tag_vectors(album_tags, dimensions, seed=seed).selectExpr(
        "vertex AS tag", "mass AS embedding"
    )
    return (
        tag_sizes(album_tags).filter(f"n_albums >= {min_albums}").join(vectors, "tag")
    )


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    with_norms = vectors.selectExpr(
        "*", "sqrt(aggregate(mass, 0D, (total, x) -> total + x * x)) AS length"
    )
    normalized_sql = (
        "zip_with(mass, array_repeat(length, size(mass)), (x, length) -> x / length)"
    )
    return with_norms.selectExpr("vertex", "band", f"{normalized_sql} AS mass")
