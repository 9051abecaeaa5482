"""Build forests of coalescing, self-avoiding random walks.

In each tree a walker starts at every node. A step follows a random edge to a via and another to
a node. Walkers that reach the same node merge and combine their histories. From the second step
on, each visit excludes one edge back to its node; a walker terminates if its via has no edges left.

The tree is a column, so all trees advance together: one Spark job per depth.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import takewhile

from pyspark.sql import DataFrame

from kinwalk.operators import steps
from kinwalk.operators.forest import TREE_NODE, Forest, build_paths_to_root
from kinwalk.operators.parcel_walk import BatchedWalk
from kinwalk.operators.walk_index import BOTH_HOPS, WalkIndex
from kinwalk.session import run_concurrently
from kinwalk.sources.scratch import StagedTable, materialize_and_clean_up, stage

# Writes the steps of one depth and returns a DataFrame that reads them back.
StoreFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class WalkSettings:
    """The size and random seed of a forest."""

    n_trees: int = 10
    max_depth: int = 10
    seed: int = 42

    def __post_init__(self):
        if self.n_trees < 1 or self.max_depth < 1:
            raise ValueError("n_trees and max_depth must be at least 1")


def build_forest(
    graph: DataFrame,
    settings: WalkSettings = WalkSettings(),
    repeats: str = BOTH_HOPS,
    store: StoreFn = stage,
) -> Forest:
    """Walk `graph(node, via)` and `store` each level. The result depends only on the edges and the settings."""
    with WalkIndex(graph, repeats) as index:
        return grow_forest(index, settings, store)


def grow_forest(
    index: WalkIndex, settings: WalkSettings, store: StoreFn = stage
) -> Forest:
    """Like `build_forest`, but use an existing index that several forests can share."""
    walkers = steps.seed_walkers(index.nodes, range(settings.n_trees))
    levels = walk_levels(
        walkers, index, settings.seed, range(1, settings.max_depth + 1), store=store
    )
    return Forest(
        union_levels(levels),
        settings.n_trees,
        settings.max_depth,
        index.lasting_degrees,
        by_level=True,
    )


def walk_levels(
    arrivals: DataFrame,
    index: WalkIndex,
    seed: int,
    depths: range,
    stop_nodes: DataFrame | None = None,
    store: StoreFn = stage,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each depth with its attempted steps, until the depth limit is reached or no walkers remain.

    A walker terminates when it reaches one of the `stop_nodes(tree, depth, node_id)`. Steps are stored separately
    from histories, which are retained for at most two depths at a time. On a sharded graph, walkers are processed
    in packed batches until some histories grow too long, and as individual rows from then on.
    """
    batched_walk = BatchedWalk(index, seed) if index.node_shards is not None else None

    def is_packed(moves: StagedTable) -> bool:
        return "parcel" in moves.rows.columns

    def stage_row_step(arrivals: DataFrame, depth: int) -> StagedTable:
        return StagedTable(
            take_step(arrivals, index, seed, depth), n_alive="count(parent)"
        )

    def stage_first_step(depth: int) -> StagedTable:
        if batched_walk is None:
            return stage_row_step(arrivals, depth)
        if depth == 1:
            return batched_walk.step(batched_walk.pack(arrivals), depth)
        with batched_walk.stored(batched_walk.pack(arrivals)) as packed:
            return stage_next_step(packed, depth)

    def stage_next_step(moves: StagedTable, depth: int) -> StagedTable:
        stop_keys = (
            None
            if stop_nodes is None
            else stop_nodes.filter(f"depth = {depth - 1}").select("tree", "node_id")
        )
        if is_packed(moves) and batched_walk.can_merge(moves):
            return batched_walk.step(moves.rows, depth, stop_keys)
        active = (
            batched_walk.arrivals(moves.rows, depth)
            if is_packed(moves)
            else steps.get_next_arrivals(moves.rows)
        )
        return stage_row_step(
            (
                active
                if stop_keys is None
                else active.join(stop_keys, ["tree", "node_id"], "left_anti")
            ),
            depth,
        )

    pending = [stage_first_step(depth) for depth in depths[:1]]
    for depth in takewhile(lambda _: pending, depths):
        moves = pending.pop()
        steps_df = (
            batched_walk.recorded_steps(moves.rows, depth)
            if is_packed(moves)
            else steps.recorded_steps(moves.rows)
        )
        jobs = [partial(store, steps_df)]
        if moves.measures["n_alive"] and depth + 1 in depths:
            jobs.append(partial(stage_next_step, moves, depth + 1))
        level, *pending = run_concurrently(arrivals.sparkSession, operator.call, jobs)
        moves.discard()
        yield depth, level


def walk_tracked_leaves(
    start_nodes: DataFrame,
    tracked_leaves: DataFrame,
    index: WalkIndex,
    seed: int,
    trees: range,
    max_depth: int,
) -> Forest:
    """Walk from all `start_nodes` (rows of `index.nodes`) and keep only the forest above `tracked_leaves`.

    Untracked walkers only contribute their histories. In a batched walk, their steps are never recorded.
    """
    depths = range(1, max_depth + 1)
    levels = (
        None
        if index.node_shards is None
        else _walk_tracked_levels(
            start_nodes, tracked_leaves, index, seed, trees, depths
        )
    )
    if levels:
        return Forest(union_levels(levels), len(trees), max_depth)
    levels = walk_levels(steps.seed_walkers(start_nodes, trees), index, seed, depths)
    return Forest(union_levels(levels), len(trees), max_depth).only(tracked_leaves)


def _walk_tracked_levels(
    start_nodes: DataFrame,
    tracked_leaves: DataFrame,
    index: WalkIndex,
    seed: int,
    trees: range,
    depths: range,
) -> list[tuple[int, DataFrame]] | None:
    """Return each depth with the tracked walkers' steps, or None if some histories grow too long to batch."""
    batched_walk = BatchedWalk(index, seed, marked_only=True)
    levels = []
    marked = start_nodes.join(
        tracked_leaves.selectExpr("node", "1L AS mark").distinct(), "node", "left"
    ).fillna({"mark": 0})
    moves = batched_walk.step(batched_walk.seed(marked, trees), depths[0])
    for depth in depths:
        with moves as current_moves:
            levels.append(
                (depth, stage(batched_walk.recorded_steps(current_moves.rows, depth)))
            )
            if depth == depths[-1] or not current_moves.measures["n_alive"]:
                break
            if not batched_walk.can_merge(current_moves):
                return None
            moves = batched_walk.step(current_moves.rows, depth + 1)
    return levels


def take_step(
    arrivals: DataFrame, index: WalkIndex, seed: int, depth: int
) -> DataFrame:
    """Compute the moves into `depth`: unconstrained at depth 1, self-avoiding after that."""
    # A history holds each node at most once per depth.
    longest_history = index.n_nodes * depth
    if index.shards is not None:
        return steps.sharded_step(
            arrivals, index, seed, longest_history, avoiding=depth > 1
        )
    if depth == 1:
        return steps.random_step(arrivals, index, seed)
    return steps.avoiding_step(arrivals, index, seed, longest_history)


def union_levels(levels: Iterable[tuple[int, DataFrame]]) -> DataFrame:
    """Union the steps of all levels. Each depth is a literal, so filtering on it prunes the other levels."""
    level_dfs = (
        rows.selectExpr("tree", f"{depth} AS depth", "* EXCEPT (tree, depth)")
        for depth, rows in levels
    )
    return reduce(DataFrame.union, level_dfs)


def get_walk_roots(forest: Forest) -> DataFrame:
    """Return the roots `(tree, depth, node)`: dead ends and nodes at the maximum depth. Needs all attempted steps."""
    dead_ends = forest.steps.filter("parent IS NULL AND depth > 1").selectExpr(
        "tree", "depth - 1", "child"
    )
    final_nodes = forest.links.filter(f"depth = {forest.max_depth}").selectExpr(
        "tree", "depth", "parent AS node"
    )
    return final_nodes.distinct().union(dead_ends)


def get_root_visits(forest: Forest) -> DataFrame:
    """For each root `(tree, depth, node)`, return one row `(seen, is_root)` per node in its subtree."""
    if forest.is_large:
        return _propagate_roots_top_down(forest)
    return build_paths_to_root(forest).selectExpr(
        "tree",
        "depth + size(line) - 1 AS depth",
        "element_at(line, -1) AS node",
        "node AS seen",
        "size(line) = 1 AS is_root",
    )


def _propagate_roots_top_down(forest: Forest) -> DataFrame:
    """Propagate each root to its descendants, level by level. No row holds a path, and each link is joined once."""
    levels = []
    for depth in range(forest.max_depth, 0, -1):
        links = forest.links.filter(f"depth = {depth}")
        if levels:
            parent_roots = levels[-1].selectExpr(
                "tree", "seen AS parent", "depth AS height", "node AS root"
            )
            links = links.join(parent_roots, ["tree", "parent"], "left")
        else:
            links = links.selectExpr("*", "int(NULL) AS height", "NULL AS root")
        root_exprs = (
            "coalesce(height, depth) AS depth",
            "coalesce(root, parent) AS node",
        )
        levels.append(
            stage(
                links.selectExpr(
                    "tree", *root_exprs, "child AS seen", "root IS NULL AS is_last"
                )
            )
        )
    descendants = reduce(DataFrame.union, levels)
    roots = (
        descendants.filter("is_last")
        .select(TREE_NODE)
        .distinct()
        .selectExpr("*", "node AS seen", "true AS is_root")
    )
    return roots.union(descendants.selectExpr(*TREE_NODE, "seen", "false"))


def visits_to_arrivals(visits: DataFrame, index: WalkIndex) -> DataFrame:
    """Convert the output of `get_root_visits` to arrivals, dropping vertices that are no longer in the graph."""
    visited_ids = index.nodes.selectExpr("node AS seen", "node_id AS seen_id")
    return (
        visits.join(visited_ids, "seen")
        .join(index.nodes, "node")
        .selectExpr(
            "tree",
            "depth + 1 AS depth",
            "node",
            "node_id",
            "node_degree",
            "if(is_root, array(), array(seen_id)) AS history",
        )
    )


def advance_roots(forest: Forest, graph: DataFrame, seed: int) -> DataFrame:
    """Advance every finished walker by one more self-avoiding step on `graph`.

    Returns `(tree, depth, node, via, target)` per root. `via` and `target` are null if the node has no
    edges; `target` is also null if the history excludes all of the via's edges. With the forest's original
    `seed` the walk simply continues, so walkers that had stopped would mostly stop again; a different seed
    resamples the step for every root.
    """
    visits = stage(get_root_visits(forest))
    with WalkIndex(graph) as index:
        steps_df = materialize_and_clean_up(
            lambda: _advance_walkers(
                visits_to_arrivals(visits, index), index, seed, forest.max_depth
            )
        )
    steps_df = steps_df.selectExpr(
        "tree", "depth - 1 AS depth", "child AS node", "via", "parent AS target"
    )
    return visits.filter("is_root").select(*TREE_NODE).join(steps_df, TREE_NODE, "left")


def _advance_walkers(
    arrivals: DataFrame, index: WalkIndex, seed: int, max_depth: int
) -> DataFrame:
    """Advance walkers at depths up to `max_depth` by one step, in batches if the graph and their histories allow."""
    steps_df = (
        None
        if index.node_shards is None
        else BatchedWalk(index, seed).step_from_any_depth(arrivals)
    )
    if steps_df is not None:
        return steps_df
    step_fn = steps.avoiding_step if index.shards is None else steps.sharded_step
    return steps.recorded_steps(
        step_fn(arrivals, index, seed, index.n_nodes * (max_depth + 1))
    )
