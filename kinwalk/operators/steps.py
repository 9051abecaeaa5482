"""Advance all walkers in all trees by one step: from a node, through a via, to a node.

Steps exchange rows in two schemas.

- *Arrivals*: `tree`, `depth` (the one about to be entered), `node`, `node_id`, `node_degree` and
  `history`, a bitmap of the visits made before reaching `node`. Rows with the same tree, depth
  and node belong to one walker. An optional `exit` column, where not null, overrides the random first hop.
- *Moves*: `tree`, `depth`, `child`, `via`, `parent` (null at a dead end), `parent_id`,
  `parent_degree`, `history` and `is_link`. A long history is split across several
  rows, of which exactly one has `is_link` set.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, pmod, posexplode_outer

from kinwalk.functions import bitmaps
from kinwalk.functions.draws import (
    NODE_HOP,
    VIA_HOP,
    key_digest_sql,
    draw_position,
    skip_excluded_positions,
)
from kinwalk.functions.list_shards import move_in_shard
from kinwalk.functions.packed_lists import MOVES_SCHEMA, PackedAdjacencyLists
from kinwalk.operators import skew
from kinwalk.operators.walk_index import EXIT, WalkIndex
from kinwalk.sources.scratch import StagedTable, stage

WALKER = ["node_id", "tree", "depth"]
# History sizes are first summed into this many hash bins of walkers, which allows map-side aggregation.
_N_BINS = 1 << 14

# Each visit to a node excludes one of its parallel edges, until none remain. In the sorted `runs` a node
# appears once per visit, at most `depth` times; the number of its later entries determines which edge.
_BARRED_POSITIONS = """
    CASE WHEN array_max(runs.length) = 1 THEN array_distinct(runs.start)
    ELSE sort_array(array_compact(transform(runs, (run, i) -> run.start + nullif(
        size(filter(slice(runs, i + 2, least(run.length, depth)), next -> next.start = run.start)),
        run.length))))
    END
"""


def seed_walkers(nodes: DataFrame, trees: Iterable[int]) -> DataFrame:
    """Create one walker per row of `nodes` and per tree, about to enter depth 1."""
    if isinstance(trees, range) and trees:
        tree_ids_expr = f"sequence({trees[0]}, {trees[-1]}, {trees.step})"
    else:
        tree_ids_expr = f"cast(array({', '.join(map(str, trees))}) AS array<int>)"
    return skew.spread(nodes, "node").selectExpr(
        f"explode({tree_ids_expr}) AS tree",
        "1 AS depth",
        "*",
        "cast(array() AS array<bigint>) AS history",
    )


def random_step(walkers: DataFrame, index: WalkIndex, seed: int) -> DataFrame:
    """Move the initial walkers without excluding any edge, so a walker may stay on its current node."""
    if index.packed:
        return _move_with_broadcast_lists(walkers, index, seed, avoiding=False)
    with_via = _with_exit(walkers, seed).join(index.exits, EXIT)
    with_position = with_via.withColumn(
        "pos", draw_position(seed, NODE_HOP, "via_degree")
    )
    return _join_targets(
        with_position.selectExpr(
            "* EXCEPT (history)", "array(node_id) AS history", "true AS is_link"
        ),
        index,
    )


def avoiding_step(
    arrivals: DataFrame, index: WalkIndex, seed: int, longest_history: int | None = None
) -> DataFrame:
    """Merge the arrivals into walkers and advance each by one self-avoiding step.

    The history is intersected with the via's bitmap, and sampling skips the matching positions. The cost
    therefore scales with the history length, not the via's degree. A broadcast graph is small enough to
    bound its histories. For other graphs, no row holds much more than `skew.GROUP_LIMIT` visits; pass
    `longest_history`, if known, to skip the size check when it is within that limit.
    """
    if index.packed:
        sorted_arrivals = arrivals.repartition(*WALKER).sortWithinPartitions(*WALKER)
        return _move_with_broadcast_lists(sorted_arrivals, index, seed, avoiding=True)

    arrivals = _with_exit(arrivals, seed)
    oversized = None
    if longest_history is None or longest_history > skew.GROUP_LIMIT:
        oversized = _find_oversized_walkers(arrivals)
    if oversized is None:
        return _join_targets(
            _aim(_find_excluded_positions(_pool(arrivals, index), index), seed), index
        )

    regular_walkers = _find_excluded_positions(
        _pool(arrivals.join(oversized, WALKER, "left_anti"), index), index
    )
    parts = stage(
        _find_excluded_positions(_merge_walkers_in_parts(arrivals, oversized), index)
    )
    return _join_targets(
        _aim(regular_walkers, seed).unionByName(_pick_position_in_parts(parts, seed)),
        index,
    )


def sharded_step(
    arrivals: DataFrame,
    index: WalkIndex,
    seed: int,
    longest_history: int | None = None,
    avoiding: bool = True,
) -> DataFrame:
    """Compute the moves of `avoiding_step` (`random_step` if not `avoiding`) in two shuffles on a sharded index.

    Only walkers whose history is too long for one row fall back to the joins with `members` and `targets`.
    """
    arrivals = _with_exit(arrivals, seed)
    oversized = None
    if (
        avoiding
        and (longest_history is None or longest_history > skew.GROUP_LIMIT)
        and _may_have_oversized_history(arrivals)
    ):
        oversized = _find_oversized_walkers(arrivals)
    if oversized is None:
        return _move_in_shards(arrivals, index, seed, avoiding)

    regular_moves = _move_in_shards(
        arrivals.join(oversized, WALKER, "left_anti"), index, seed, avoiding
    )
    parts = stage(
        _find_excluded_positions(_merge_walkers_in_parts(arrivals, oversized), index)
    )
    return regular_moves.unionByName(
        _join_targets(_pick_position_in_parts(parts, seed), index)
    )


def get_next_arrivals(moves: DataFrame) -> DataFrame:
    """Convert moves to arrivals for the next depth, dropping the walkers that stopped."""
    return moves.filter("parent IS NOT NULL").selectExpr(
        "tree",
        "depth + 1 AS depth",
        "parent AS node",
        "parent_id AS node_id",
        "parent_degree AS node_degree",
        "history",
    )


def recorded_steps(moves: DataFrame) -> DataFrame:
    """Return one row `(tree, depth, child, via, parent)` per attempted step."""
    return moves.filter("is_link").selectExpr("tree", "depth", "child", "via", "parent")


def _move_with_broadcast_lists(
    arrivals: DataFrame, index: WalkIndex, seed: int, avoiding: bool
) -> DataFrame:
    """Look up both hops in the broadcast adjacency lists. Each walker's rows must be contiguous."""
    adjacency = index.packed
    exit_expr = "exit" if "exit" in arrivals.columns else "NULL"
    digests = (
        f"{key_digest_sql(seed, VIA_HOP)} AS first_hop",
        f"{key_digest_sql(seed, NODE_HOP)} AS second_hop",
    )
    with_digests = arrivals.selectExpr(
        *WALKER, "history", f"bigint({exit_expr}) AS exit", *digests
    )
    return with_digests.mapInArrow(
        lambda batches: PackedAdjacencyLists(*adjacency.value).moves(batches, avoiding),
        MOVES_SCHEMA,
    )


def _move_in_shards(
    arrivals: DataFrame, index: WalkIndex, seed: int, avoiding: bool
) -> DataFrame:
    """Merge and move walkers in their via's shard. Rows that merge share an exit, so no earlier merge is needed."""
    partitioned = index.by_exit(arrivals.select(*WALKER, "exit", "node", "history"))
    colocated = index.by_shard(
        partitioned.join(index.exits, EXIT).drop("exit")
    ).sortWithinPartitions(*WALKER, "piece")
    with_digest = colocated.selectExpr(
        "* EXCEPT (shard, piece)", f"{key_digest_sql(seed, NODE_HOP)} AS second_hop"
    )
    return with_digest.mapInArrow(
        partial(move_in_shard, n_nodes=index.n_nodes, avoiding=avoiding), MOVES_SCHEMA
    )


def _may_have_oversized_history(arrivals: DataFrame) -> bool:
    """Check for histories too long for one row without shuffling the walkers. May return a false positive."""
    upper_bound_expr = f"sum(size(history) * if(array_min(history) < 0, {bitmaps.BLOCK}L, 1L)) AS n_visits"
    bin_totals = arrivals.groupBy(pmod(F.hash(*WALKER), lit(_N_BINS))).agg(
        expr(upper_bound_expr)
    )
    return (bin_totals.selectExpr("max(n_visits)").first()[0] or 0) > skew.GROUP_LIMIT


def _find_oversized_walkers(arrivals: DataFrame) -> DataFrame | None:
    """Return the walkers whose history needs `n_parts` > 1 rows, or None if there are none."""
    sizes = arrivals.groupBy(*WALKER, "node", "exit").agg(
        expr(
            f"ceil(sum({bitmaps.n_visits('history')}) / {skew.GROUP_LIMIT}) AS n_parts"
        )
    )
    oversized = StagedTable(sizes.filter("n_parts > 1"))
    return oversized.rows if oversized.count else None


def _pool(arrivals: DataFrame, index: WalkIndex) -> DataFrame:
    """Merge arrivals into one row per walker, with its exit and combined history, including the current visit."""
    # Rows that merge share an exit, so one shuffle serves both the merge and the exit lookup.
    return (
        index.by_exit(arrivals)
        .groupBy(*WALKER, "exit")
        .agg(
            expr("first(node) AS node"),
            expr("concat(flatten(collect_list(history)), array(node_id)) AS history"),
        )
        .selectExpr("*", "0L AS part", "true AS is_link")
    )


def _merge_walkers_in_parts(arrivals: DataFrame, oversized: DataFrame) -> DataFrame:
    """Like `_pool`, but split each history across rows. All visits to one node hash to the same part."""
    previous_visits = oversized.join(
        arrivals.select(*WALKER, "history"), WALKER
    ).selectExpr("* EXCEPT (history)", "explode(history) AS word")
    visits = previous_visits.unionByName(oversized.selectExpr("*", "node_id AS word"))
    part = expr(f"pmod(xxhash64({bitmaps.word_key_sql('word')}), n_parts) AS part")
    return visits.groupBy(*WALKER, "node", "exit", part).agg(
        expr("collect_list(word) AS history"),
        expr("bool_or(word = node_id) AS is_link"),
    )


def _with_exit(walkers: DataFrame, seed: int) -> DataFrame:
    override_cols = {"exit"} & set(walkers.columns)
    # A non-nullable join key keeps the optimizer from recomputing the hash in a null filter.
    return walkers.withColumn(
        "exit",
        coalesce(*override_cols, draw_position(seed, VIA_HOP, "node_degree"), lit(0)),
    )


def _find_excluded_positions(walkers: DataFrame, index: WalkIndex) -> DataFrame:
    """Look up each walker's via and add the sorted adjacency list positions that the row's visits exclude."""
    # The walker's current node is always in the via's list, so the probe for its page always matches in the
    # join. That probe carries the rest of the row. Only hubs have other pages, and their probes stay narrow.
    probes = (
        walkers.join(index.exits, EXIT)
        .withColumn("n_pages", expr(index.n_pages("via_degree")))
        .select(
            "*",
            posexplode_outer(bitmaps.probes("history", "node_id", "n_pages")).alias(
                "turn", "probe"
            ),
        )
        .selectExpr(
            *WALKER,
            "part",
            "via_id",
            "probe.*",
            "if(turn = 0, struct(node, via, via_degree, is_link), NULL) AS walker",
        )
    )
    # This evaluates the lookup once, unlike a plain filter, which the optimizer would push down below it.
    runs_expr = f"filter(array({bitmaps.visited_runs_sql('words')}), runs -> walker IS NOT NULL OR size(runs) > 0)"
    return (
        probes.join(index.members, ["via_id", "page"])
        .selectExpr(
            *WALKER,
            "part",
            "via_id",
            "walker",
            "words",
            f"explode({runs_expr}) AS runs",
        )
        .groupBy(*WALKER, "part", "via_id")
        .agg(
            # Unlike first(), this does not copy the history again for every row of the group.
            expr(
                "collect_list(if(walker IS NULL, NULL, struct(walker.*, words AS history)))[0] AS walker"
            ),
            expr("sort_array(flatten(collect_list(runs))) AS runs"),
        )
        .selectExpr(*WALKER, "via_id", "walker.*", f"{_BARRED_POSITIONS} AS barred")
    )


def _aim(walkers: DataFrame, seed: int) -> DataFrame:
    """Sample `pos` from the positions that are not excluded; null if none remain."""
    ranked = walkers.withColumn(
        "rank", draw_position(seed, NODE_HOP, "via_degree - size(barred)")
    )
    return ranked.withColumn("pos", skip_excluded_positions("rank", "barred")).drop(
        "rank", "barred"
    )


def _pick_position_in_parts(parts: DataFrame, seed: int) -> DataFrame:
    """Like `_aim` for multi-row walkers: find the page of the via's adjacency list, then the position."""
    pages = (
        parts.selectExpr(*WALKER, "node", "via_degree", "explode(barred) AS bar")
        .groupBy(
            *WALKER, "node", "via_degree", expr(f"bar DIV {skew.GROUP_LIMIT} AS page")
        )
        .agg(
            expr("sort_array(collect_list(bar)) AS barred"),
            expr("count(1) AS n_bars"),
            expr("min(bar) AS first_bar"),
        )
    )
    walker_window = f"PARTITION BY {', '.join(WALKER)}"
    selected_pages = (
        pages.selectExpr(
            "* EXCEPT (barred)",
            f"sum(n_bars) OVER ({walker_window} ORDER BY page) - n_bars AS bars_before",
            f"via_degree - sum(n_bars) OVER ({walker_window}) AS n_free",
        )
        .withColumn("rank", draw_position(seed, NODE_HOP, "n_free"))
        .filter("bars_before = 0 OR first_bar <= rank + bars_before")
        .groupBy(*WALKER)
        .agg(expr("max(page) AS page"), expr("max(rank + bars_before) AS rank"))
    )
    positions = selected_pages.join(pages, [*WALKER, "page"]).select(
        *WALKER, skip_excluded_positions("rank", "barred").alias("pos")
    )
    return parts.drop("barred").join(positions, WALKER)


def _join_targets(walkers: DataFrame, index: WalkIndex) -> DataFrame:
    return walkers.join(index.targets, ["via_id", "pos"], "left").selectExpr(
        "tree",
        "depth",
        "node AS child",
        "via",
        "parent",
        "parent_id",
        "parent_degree",
        "history",
        "is_link",
    )
