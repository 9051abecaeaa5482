"""Top-k most similar neighbours of each vertex."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy

import pyarrow as pa
from pyspark.sql import DataFrame

from kinwalk.functions.weights import Scoring
from kinwalk.operators.forest import Forest
from kinwalk.operators.forest_index import IndexedForest
from kinwalk.operators.root_groups import RootGroups
from kinwalk.operators.scores import build_weights
from kinwalk.operators.threshold_merge import ThresholdMerge, collect_ids_if_few
from kinwalk.operators.wide_scan import scan_neighbors
from kinwalk.operators.wide_search import WideSearch
from kinwalk.sources.scratch import StagedTable, stage

# Above this fraction of a large forest's leaves, the sources reach most roots, so all paths are traced.
FEW_LEAVES_FRACTION = 0.05
# Above this fraction, ranking all leaves is cheaper than flagging the sources on every path.
MOST_LEAVES_FRACTION = 0.5


def top_k_similar(
    forest: Forest,
    k: int = 50,
    scoring: Scoring = Scoring(),
    sources: DataFrame | None = None,
    targets: DataFrame | None = None,
    tolerance: float = 0.0,
    keep_empty: bool = False,
    with_depths: bool = False,
) -> DataFrame:
    """Return the top `k` neighbours of each leaf as `(src, rank, dst, score, weight)`.

    Neighbours are ranked by exact score, with ties broken by id. `sources` and `targets` (column `node`)
    restrict the source leaves and the candidate neighbours. A leaf with no neighbours is omitted or, with
    `keep_empty`, gets one row in which every column except `src` is null.

    `tolerance` is the fraction by which each score may fall below the exact result's, which lets the search under
    wide roots stop early (see `WideSearch`). Narrow roots are always fully scanned, and reported scores are exact.

    `with_depths` adds a `depths` array with one entry per tree in which the pair meets. It is null for sources
    whose roots were not scanned, because their individual meetings are never computed.
    """
    ranked = find_top_k_neighbors(
        forest, k, scoring, sources, targets, tolerance, with_depths
    )
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    depths_sql = (
        "get(depths, before)"
        if "depths" in ranked.columns
        else "cast(NULL AS array<int>)"
    )
    extra_columns = [f"{depths_sql} AS depths"] * with_depths
    return ranked.selectExpr(
        "*", f"{explode_fn}(partners) AS (before, partner)"
    ).selectExpr(
        "src",
        "before + 1 AS rank",
        "partner.dst",
        "partner.score",
        "partner.weight",
        *extra_columns,
    )


def neighbor_lists(
    forest: Forest,
    k: int = 50,
    scoring: Scoring = Scoring(),
    sources: DataFrame | None = None,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Return `top_k_similar` results as one `(src, neighbors, scores)` row per leaf. The arrays may be empty."""
    ranked = find_top_k_neighbors(forest, k, scoring, sources, targets)
    return ranked.selectExpr(
        "src", "partners.dst AS neighbors", "partners.score AS scores"
    )


def find_top_k_neighbors(
    forest: Forest,
    k: int,
    scoring: Scoring = Scoring(),
    sources: DataFrame | None = None,
    targets: DataFrame | None = None,
    tolerance: float = 0.0,
    with_depths: bool = False,
) -> DataFrame:
    """Return one `(src, n_met, partners)` row per leaf, where `partners` holds ranked `(dst, weight, score)` entries.

    Exact results do not depend on the strategy: scanning replicated roots, scanning wide roots in bands, or
    searching the widest roots. `n_met`, the number of leaves a source meets, is null for sources under wide roots.
    For a small set of `sources`, only their subtrees are traced (or read, if the forest is indexed).
    """
    if k < 1 or not 0 <= tolerance < 1:
        raise ValueError("k must be at least 1, and tolerance from 0 to below 1")
    if (k, scoring) in forest.rankings and targets is None and not with_depths:
        return _filter_by_sources(forest.rankings[k, scoring], sources)
    weights = build_weights(forest, scoring)
    if (
        isinstance(forest, IndexedForest)
        and (ids := collect_ids_if_few(sources, forest.n_trees)) is not None
    ):
        partner_lists = ThresholdMerge(forest, weights, k, targets, tolerance).partners(
            ids
        )
        return partner_lists.selectExpr("src", "bigint(NULL) AS n_met", "partners")
    source_fraction = 0.0
    if sources is not None and forest.is_large:
        sources = StagedTable(sources.select("node").distinct()).lookup()
        source_fraction = forest.share_of_leaves(sources)
    if source_fraction > FEW_LEAVES_FRACTION:
        # Trace the paths in a copy, because they may be released before the caller's forest is.
        forest = copy(forest)
    else:
        forest = forest.around(sources)
    if source_fraction > MOST_LEAVES_FRACTION and not tolerance:
        return _filter_by_sources(
            find_top_k_neighbors(
                forest, k, scoring, targets=targets, with_depths=with_depths
            ),
            sources,
        )
    groups = RootGroups(
        forest, sources, targets, prune=source_fraction <= FEW_LEAVES_FRACTION
    )
    ranked = groups.partners(weights, k, with_depths=with_depths)
    if groups.crowded is None:
        return ranked
    wide_ranked = (
        None if tolerance else scan_neighbors(forest, weights, k, groups, targets)
    )
    if wide_ranked is None:
        wide_ranked = WideSearch(forest, weights, k, targets, tolerance).partners(
            groups.crowded
        )
    return ranked.unionByName(wide_ranked, allowMissingColumns=True)


def cache_ranking(forest: Forest, k: int, scoring: Scoring = Scoring()) -> Forest:
    """Eagerly rank all leaves and cache the result for later queries with the same `k` and `scoring`."""
    forest.rankings[k, scoring] = stage(find_top_k_neighbors(forest, k, scoring))
    return forest


def neighbors_of(
    forest: Forest, ids: Sequence[str], k: int = 10, scoring: Scoring = Scoring()
) -> DataFrame:
    """Return `(src, rank, dst, score)` for a few leaves, processing only their subtrees.

    A leaf with no neighbours gets one row in which every column except `src` is null.
    """
    sources = forest.links.sparkSession.createDataFrame(
        pa.table({"node": pa.array(ids, pa.string())})
    )
    return top_k_similar(forest, k, scoring, sources, keep_empty=True).drop("weight")


def _filter_by_sources(ranked: DataFrame, sources: DataFrame | None) -> DataFrame:
    return (
        ranked
        if sources is None
        else ranked.join(sources.selectExpr("node AS src"), "src", "left_semi")
    )
