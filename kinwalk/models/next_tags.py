"""Predict an album's next tags with a nearest-neighbour model over tags.

The model is a matrix holding, for each pair of tags, the fraction of albums with the first tag that also have
the second. An album's score for a candidate tag is the sum of these fractions over its existing tags, plus the
candidate's overall popularity. This matrix product is tiled by album bucket and bounded-width column block.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull

from kinwalk.functions.tag_scores import FIXED_POINT_SCALE, best_missing_tags
from kinwalk.operators.cooccurrence import shared_album_counts
from kinwalk.operators.skew import add_row_index, get_task_count, top_n_per_group
from kinwalk.operators.tag_sets import tag_sizes
from kinwalk.sources.scratch import StagedTable, stage

MODEL_CELLS_PER_TILE = 4_000_000
ALBUMS_PER_TILE = 500_000


def predict_next_tags(
    album_tags: DataFrame, k: int = 10, shrinkage: int = 5
) -> DataFrame:
    """Return `(album, rank, tag, score)` for the top `k` tags in `album_tags` that each album does not have yet.

    `shrinkage` is added to each tag's album count to down-weight estimates with low support.
    """
    album_tags = stage(album_tags)
    tags = StagedTable(add_row_index(tag_sizes(album_tags), "tag", "number"))
    indexed_edges = stage(
        album_tags.join(tags.lookup(), "tag").selectExpr("album", "number AS tag")
    )
    albums = StagedTable(
        indexed_edges.groupBy("album").agg(expr("collect_list(tag) AS own"))
    )
    n_tags, n_albums = tags.count, albums.count
    block_width = max(min(MODEL_CELLS_PER_TILE // max(n_tags, 1), n_tags), 1)
    n_blocks = max(math.ceil(n_tags / block_width), 1)
    n_buckets = get_task_count(album_tags, n_albums, ALBUMS_PER_TILE)

    # Append an extra matrix row that holds each tag's popularity.
    matrix_entries = (
        shared_album_counts(indexed_edges)
        .join(tags.lookup().selectExpr("number AS src", "n_albums"), "src")
        .selectExpr(
            "src",
            "dst",
            f"bigint(n_shared / (n_albums + {shrinkage}) * {FIXED_POINT_SCALE}) AS value",
        )
        .union(tags.rows.selectExpr(f"{n_tags}L", "number", "n_albums"))
    )
    model = matrix_entries.groupBy(
        "src", expr(f"int(dst DIV {block_width}) AS block")
    ).agg(
        expr(f"collect_list(struct(int(dst % {block_width}) AS col, value)) AS cells")
    )
    tile_sql = f"band * {n_blocks} + block AS tile"
    model = model.selectExpr("*", f"explode(sequence(0, {n_buckets - 1})) AS band")
    model = model.selectExpr(tile_sql, "src", "cells.col", "cells.value")
    tiled_albums = albums.rows.selectExpr(
        "*",
        f"pmod(hash(album), {n_buckets}) AS band",
        f"explode(sequence(0, {n_blocks - 1})) AS block",
    ).selectExpr(tile_sql, "block", "album", "own")
    score_tile = partial(
        best_missing_tags, shape=(n_tags + 1, block_width), n_albums=n_albums, k=k
    )
    candidates = (
        tiled_albums.unionByName(model, allowMissingColumns=True)
        .repartitionById(n_buckets * n_blocks, "tile")
        .sortWithinPartitions(isnull("src"))
        .mapInArrow(score_tile, "album string, number bigint, score double")
    )
    ranked = top_n_per_group(candidates, ["album"], "score DESC, number", k)
    return ranked.join(tags.lookup(), "number").select("album", "rank", "tag", "score")
