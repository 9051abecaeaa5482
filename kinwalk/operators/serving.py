"""Serving queries over a forest: similar-album requests, tag suggestions and recommendations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kinwalk.functions.list_sums import (
    PACKED_LISTS_SCHEMA,
    best_of_lists,
    list_entries,
    pack_lists,
)
from kinwalk.functions.weights import MAX_VALUE_BY_TYPE, Scoring
from kinwalk.operators.forest import TREE_NODE, Forest, ancestor_paths
from kinwalk.operators.neighbors import (
    find_top_k_neighbors,
    neighbor_lists,
    top_k_similar,
)
from kinwalk.operators.root_groups import RootGroups
from kinwalk.operators.scores import build_weights
from kinwalk.operators.skew import (
    Pairing,
    salted_join_totals,
    add_row_index,
    prepare_for_skew_join,
    spread,
    top_n_per_group,
)
from kinwalk.sources.scratch import StagedTable, stage, stage_unscoped

DEFAULT_LIST_SIZE = 50
LONG_LIST = 256
# Requests covering this fraction of the leaves reach nearly all roots, so they cost about as much as ranking every leaf.
MANY_LEAVES = 0.2
# Up to this mean root width, storing all pairwise scores takes little more space than storing the paths.
NARROW_ROOTS = 64
ENTRIES_PER_LISTENER = 1_000_000

_BRANCH = ["tree", "depth", "child"]


def precompute_rankings(forest: Forest, requests: DataFrame) -> None:
    """Cache rankings for all leaves if `requests` cover many leaves of a large forest. Later requests reuse them."""
    if (LONG_LIST, Scoring()) in forest.rankings or not forest.is_large:
        return
    if forest.share_of_leaves(requests.select("album").distinct()) > MANY_LEAVES:
        forest.rankings[LONG_LIST, Scoring()] = stage_unscoped(
            find_top_k_neighbors(forest, LONG_LIST)
        )


def answer_requests(
    forest: Forest, requests: DataFrame, with_scores: bool = True
) -> DataFrame:
    """Return `(request_id, status, neighbors, scores)` for each `(request_id, album, list_size)` request.

    `status` is "invalid" if the album is null or the size is below 1, "unknown" if the album is not a
    leaf, and "ok" otherwise. Only requested albums are scored, and they are deduplicated first. Very long lists
    are computed separately so that they do not slow down other requests. The `scores` column is omitted
    if `with_scores` is False.
    """
    query_sql = (
        f"struct(album, coalesce(list_size, {DEFAULT_LIST_SIZE}) AS size) AS question"
    )
    keyed_requests = requests.selectExpr("request_id", query_sql)
    queries = StagedTable(
        keyed_requests.groupBy("question")
        .agg(expr("count(1) AS n_members"))
        .select("*", "question.*"),
        usual=f"max(if(size BETWEEN 1 AND {LONG_LIST}, size, NULL))",
        long=f"max(if(size > {LONG_LIST}, size, NULL))",
    )
    standard_k = queries.measures["usual"] or 1
    large_k = queries.measures["long"]
    requested_albums = (
        queries.rows.filter("size >= 1")
        .groupBy(expr("album AS node"))
        .agg(expr("max(size) AS size"))
    )
    forest = forest if forest.is_traced else forest.around(requested_albums)
    if (LONG_LIST, Scoring()) in forest.rankings:
        standard_k = LONG_LIST
    rankings = neighbor_lists(
        forest, standard_k, sources=requested_albums.filter(f"size <= {standard_k}")
    )
    if large_k:
        rankings = rankings.union(
            neighbor_lists(
                forest, large_k, sources=requested_albums.filter(f"size > {standard_k}")
            )
        )
    status_sql = "CASE WHEN album IS NULL OR size < 1 THEN 'invalid' WHEN neighbors IS NULL THEN 'unknown' ELSE 'ok' END"
    length_sql = "greatest(least(size, size(neighbors)), 0)"
    answers = queries.rows.join(
        rankings.withColumnRenamed("src", "album").hint("merge"), "album", "left"
    ).selectExpr(
        "question",
        "n_members",
        f"{status_sql} AS status",
        f"coalesce(slice(neighbors, 1, {length_sql}), array()) AS neighbors",
        *[f"coalesce(slice(scores, 1, {length_sql}), array()) AS scores"] * with_scores,
    )
    return salted_join_totals(keyed_requests, answers, "question", "request_id").drop(
        "question", "n_members"
    )


def explode_answers(answers: DataFrame) -> DataFrame:
    """Explode answers into `(request_id, rank, dst, score)`. An empty answer yields one row with only `request_id` set."""
    entries = answers.selectExpr(
        "request_id",
        "posexplode_outer(arrays_zip(neighbors, scores)) AS (before, entry)",
    )
    return entries.selectExpr(
        "request_id",
        "before + 1 AS rank",
        "entry.neighbors AS dst",
        "entry.scores AS score",
    )


def suggest_tags(
    forest: Forest, album_tags: DataFrame, n_neighbors: int = 10, n_tags: int = 5
) -> DataFrame:
    """Return new tags as `(album, rank, tag, support)`, ranked by the summed scores of neighbours that have them."""
    album_tags = stage(album_tags)
    candidate_tags = (
        top_k_similar(forest, n_neighbors)
        .hint("merge")
        .join(album_tags.toDF("dst", "tag"), "dst")
        .groupBy(col("src").alias("album"), "tag")
        .agg(expr("sum(weight) AS weight"))
        .join(album_tags, ["album", "tag"], "left_anti")
    )
    return top_n_per_group(
        candidate_tags, ["album"], "weight DESC, tag", n_tags
    ).selectExpr(
        "album", "rank", "tag", f"{build_weights(forest).score('weight')} AS support"
    )


def recommend(forest: Forest, taggings: DataFrame, k: int = 10) -> DataFrame:
    """Return each listener's top `k` new albums as `(listener_id, rank, album, affinity)`.

    `affinity` is the sum of an album's similarity scores with the albums the listener has tagged.
    """
    weights = build_weights(forest)
    history = stage(
        taggings.filter("listener_id IS NOT NULL")
        .selectExpr("listener_id AS owner", "album AS leaf")
        .join(
            prepare_for_skew_join(forest.leaves, "node").toDF("leaf"),
            "leaf",
            "left_semi",
        )
        .distinct()
    )
    groups = RootGroups(forest)
    if (
        groups.crowded is None
        and groups.mean_width <= NARROW_ROOTS
        and weights.sql_type == "bigint"
    ):
        ranked = _recommend_from_lists(forest, history, k)
    else:
        ranked = _recommend_from_roots(forest, groups, history, k)
    return ranked.selectExpr(
        "owner AS listener_id",
        "rank",
        "dst AS album",
        f"{weights.score('weight')} AS affinity",
    )


def _recommend_from_lists(forest: Forest, history: DataFrame, k: int) -> DataFrame:
    """Score each leaf once across all trees, then sum the neighbour lists of each listener's albums.

    A listener with one album needs only the top `k` entries of its list. For listeners whose lists may not
    fit in one task, the aggregation is partitioned by album.
    """
    weights = build_weights(forest)
    leaf_index = StagedTable(
        add_row_index(forest.leaves.toDF("leaf"), "leaf", "number")
    )
    padded_ids = leaf_index.lookup().selectExpr(
        "leaf", f"lpad(number, {len(str(leaf_index.count))}, '0') AS name"
    )
    partner_weights = RootGroups(forest.with_leaves_renamed(padded_ids)).partners(
        weights, k=leaf_index.count
    )
    partner_weights = partner_weights.selectExpr(
        "bigint(src)", "cast(partners.dst AS array<bigint>)", "partners.weight"
    )
    packed = partner_weights.toDF("number", "partners", "weights").mapInArrow(
        partial(pack_lists, k=k), PACKED_LISTS_SCHEMA
    )
    partner_lists = StagedTable(
        packed.filter("n_met > 0"), longest="coalesce(max(n_met), 1)"
    )

    max_albums = min(
        ENTRIES_PER_LISTENER // partner_lists.measures["longest"],
        MAX_VALUE_BY_TYPE["bigint"] // max(weights.highest, 1),
    )
    history_with_counts = salted_join_totals(
        history,
        history.groupBy("owner").agg(expr("count(1) AS n_members")),
        "owner",
        "leaf",
    )
    indexed_history = StagedTable(
        history_with_counts.join(leaf_index.lookup(), "leaf").drop("leaf"),
        n_long=f"count_if(n_members > {max_albums})",
    )
    list_columns = (
        f"if(n_members = 1, least(n_met, {k}), n_met) AS n_met",
        "if(n_members = 1, best, met) AS met",
    )
    short_histories = indexed_history.rows.filter(f"n_members <= {max_albums}").join(
        partner_lists.rows.hint("merge"), "number"
    )
    entry_schema = f"owner {dict(history.dtypes)['owner']}, dst bigint, weight bigint"
    ranked = (
        spread(short_histories.selectExpr("owner", "number", *list_columns), "owner")
        .sortWithinPartitions("owner")
        .mapInArrow(partial(best_of_lists, k=k), f"{entry_schema}, rank int")
    )
    if indexed_history.measures["n_long"]:
        long_histories = StagedTable(
            indexed_history.rows.filter(f"n_members > {max_albums}").select(
                "owner", "number"
            )
        ).lookup()
        affinities = (
            partner_lists.rows.drop("best")
            .join(long_histories, "number")
            .mapInArrow(list_entries, entry_schema)
            .groupBy("owner", "dst")
            .agg(expr("sum(cast(weight AS decimal(38, 0))) AS weight"))
            .join(long_histories.toDF("owner", "dst"), ["owner", "dst"], "left_anti")
        )
        ranked = ranked.unionByName(
            top_n_per_group(affinities, ["owner"], "weight DESC, dst", k)
        )
    return ranked.join(leaf_index.lookup(), expr("dst = number")).selectExpr(
        "owner", "leaf AS dst", "weight", "rank"
    )


def _recommend_from_roots(
    forest: Forest, groups: RootGroups, history: DataFrame, k: int
) -> DataFrame:
    """Score listeners against replicas of their albums' roots, which avoids materializing leaf pairs."""
    scored, oversized_histories = groups.bag_partners(history, build_weights(forest), k)
    ranked = scored.selectExpr(
        "src", "posexplode(partners) AS (before, partner)"
    ).selectExpr("src AS owner", "partner.dst", "partner.weight", "before + 1 AS rank")
    return (
        ranked
        if oversized_histories is None
        else ranked.unionByName(_recommend_in_tiles(forest, oversized_histories, k))
    )


def _recommend_in_tiles(forest: Forest, history: DataFrame, k: int) -> DataFrame:
    """Rank albums for listeners with too many candidates for one task, partitioning the aggregation by album.

    A listener's weights are summed per branch before the branch is expanded to its leaves, so each
    candidate produces one row per tree regardless of history length.
    """
    branch_leaves = ancestor_paths(forest).selectExpr(*_BRANCH, "leaf AS dst")
    candidates = Pairing(
        stage(_find_sibling_branches(forest, history)),
        branch_leaves,
        _BRANCH,
        ("owner", "dst"),
    )
    affinities = (
        candidates.rows()
        .repartition(candidates.n_tasks, "owner", "dst")
        .groupBy("owner", "dst")
        .agg(expr("sum(weight) AS weight"))
    )
    return top_n_per_group(affinities, ["owner"], "weight DESC, dst", k)


def _find_sibling_branches(forest: Forest, history: DataFrame) -> DataFrame:
    """Return `(owner, tree, depth, child, weight)` for branches that join the owner's paths but contain none of them.

    All leaves of such a branch meet each of the owner's albums at the same depth, so they share one `weight`.
    """
    weights = build_weights(forest)
    owner_node_keys = ["owner", *TREE_NODE]
    owner_paths = stage(
        history.join(prepare_for_skew_join(ancestor_paths(forest), "leaf"), "leaf")
    )
    node_weight_sql, parent_weight_sql = (
        weights.lookup(weights.by_depth, position)
        for position in ("depth - 1", "depth")
    )
    weight_deltas = owner_paths.groupBy(*owner_node_keys).agg(
        expr(
            f"sum(cast({node_weight_sql} - if(is_root, 0, {parent_weight_sql}) AS decimal(38, 0))) AS gain"
        ),
        expr("min(leaf) AS first_leaf"),
    )
    cumulative_weights = stage(
        owner_paths.join(prepare_for_skew_join(weight_deltas, "node"), owner_node_keys)
        .selectExpr(
            "*",
            "sum(gain) OVER (PARTITION BY owner, tree, leaf ORDER BY depth DESC) AS weight",
        )
        .filter("leaf = first_leaf")
        .select(*owner_node_keys, "weight")
    )
    branches = Pairing(
        cumulative_weights,
        forest.links.withColumnRenamed("parent", "node"),
        TREE_NODE,
        ("owner", "child"),
    ).rows()
    visited_branches = owner_paths.select("owner", *_BRANCH).distinct()
    return branches.join(visited_branches, visited_branches.columns, "left_anti").drop(
        "node"
    )
