"""Executor-side signature comparison within one tile of bounded size (see `operators.wide_nodes`)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinwalk.functions.leaf_runs import to_weight_array
from kinwalk.functions.local_components import union_components
from kinwalk.functions.shipping import register_module_by_value

register_module_by_value(__name__)

BEST_SCHEMA = "src string, dst string, weight {}"
LINK_SCHEMA = "src string, dst string"
# Process sources in small chunks so that their weights fit in the CPU cache.
CELLS_AT_ONCE = 1 << 19
FIRST_HEAD = 512


def best_in_tile(
    sources: pa.Table,
    targets: pa.Table,
    gains: np.ndarray,
    n_best: int,
    tolerance: float = 0.0,
) -> pa.Table:
    """Return the top `n_best` targets for each source by weight, breaking ties by id.

    Targets are scanned in id order, doubling the scanned prefix on each pass. No weight can exceed the source's
    upper bound (the total gain of its signature), and later targets lose ties. A source can therefore stop early
    once the lowest of its top weights reaches that bound, within the relative `tolerance`.
    """
    targets, n_best = targets.sort_by("leaf"), max(min(n_best, len(targets)), 1)
    top_weights, top_targets = (
        np.zeros((len(sources), n_best), dtype) for dtype in (gains.dtype, np.int64)
    )
    upper_bounds = _compute_upper_bounds(sources, gains)
    active = np.arange(len(sources))
    start, end = 0, max(FIRST_HEAD, n_best)
    while len(active) and start < len(targets):
        for offset, weights in _weights(
            sources.take(active), targets.slice(start, end - start), gains
        ):
            source_rows = active[offset : offset + len(weights)]
            better_cols = np.flatnonzero(
                (weights > top_weights[source_rows, -1:]).any(axis=0)
            )
            candidates = np.hstack(
                [
                    top_targets[source_rows],
                    np.tile(start + better_cols, (len(source_rows), 1)),
                ]
            )
            rows, columns, values = best_cells(
                np.hstack([top_weights[source_rows], weights[:, better_cols]]),
                n_best,
                least=1,
            )
            positions = source_rows[rows], np.arange(len(rows)) - np.searchsorted(
                rows, rows
            )
            top_weights[positions], top_targets[positions] = (
                values,
                candidates[rows, columns],
            )
        gaps = upper_bounds[active] - top_weights[active, -1]
        active = active[gaps > upper_bounds[active] * (tolerance * (1 - 1e-12))]
        start, end = end, 2 * end
    rows, ranks = np.nonzero(top_weights)
    endpoints = {
        "src": sources["leaf"].take(rows),
        "dst": targets["leaf"].take(top_targets[rows, ranks]),
    }
    return pa.table({**endpoints, "weight": to_weight_array(top_weights[rows, ranks])})


def links_in_tile(
    sources: pa.Table, targets: pa.Table, gains: np.ndarray, min_weight: int
) -> pa.Table:
    """Return at most one link per leaf, preserving the connected components of pairs with weight >= `min_weight`."""
    leaves = pa.chunked_array(
        [*sources["leaf"].chunks, *targets["leaf"].chunks], pa.string()
    )
    component_roots = np.arange(len(leaves))
    for offset, weights in _weights(sources, targets, gains):
        rows, columns = np.nonzero(weights >= min_weight)
        component_roots = union_components(
            component_roots, offset + rows, len(sources) + columns
        )
    non_roots = np.flatnonzero(component_roots != np.arange(len(leaves)))
    return pa.table(
        {"src": leaves.take(non_roots), "dst": leaves.take(component_roots[non_roots])}
    )


def summarise_runs(
    summarise: Callable,
    gains: np.ndarray,
    length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply `summarise` to each tile of up to `length` rows, split into sources and targets by `is_source`."""
    for batch in batches:
        for start in range(0, len(batch), length):
            tile = pa.table(batch.slice(start, length))
            sources = tile.filter(tile["is_source"])
            targets = tile.filter(pc.invert(tile["is_source"]))
            yield from summarise(sources, targets, gains).to_batches()


def _weights(
    sources: pa.Table, targets: pa.Table, gains: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each source chunk's row offset and the total gain that its sources share with each target.

    A node's gain is `gains[code % len(gains)]`, where the index satisfies `index // 2 == depth - 1`.
    """
    src_chains = _build_chains(sources, len(gains))
    dst_chains = _build_chains(targets, len(gains))
    # A tile has few distinct chains, so compare against those and look up the result for each target.
    trees = [
        (src_chains[tree], *_deduplicate_chains(dst_chains[tree]))
        for tree in src_chains.keys() & dst_chains.keys()
    ]
    if not trees:
        return
    chunk_size = max(CELLS_AT_ONCE // len(targets), 1)
    for start in range(0, len(sources), chunk_size):
        weights = 0
        for chains, unique_chains, inverse in trees:
            chunk = chains[start : start + chunk_size]
            node_gains = np.where(chunk < 0, 0, gains[chunk % len(gains)])
            weights += np.einsum(
                "tsd,sd->ts", unique_chains[:, None] == chunk, node_gains
            ).take(inverse, axis=0)
        yield start, np.ascontiguousarray(weights.T)


def _compute_upper_bounds(members: pa.Table, gains: np.ndarray) -> np.ndarray:
    signatures = members["signature"].combine_chunks()
    upper_bounds = np.zeros(len(members), gains.dtype)
    codes = pc.list_flatten(signatures).to_numpy()
    np.add.at(
        upper_bounds,
        pc.list_parent_indices(signatures).to_numpy(),
        gains[codes % len(gains)],
    )
    return upper_bounds


def _deduplicate_chains(chains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct chains and each row's index into them. A chain's lowest node uniquely identifies it."""
    lowest_nodes = chains[np.arange(len(chains)), (chains >= 0).argmax(axis=1)]
    _, first_indices, inverse = np.unique(
        lowest_nodes, return_index=True, return_inverse=True
    )
    return chains[first_indices], inverse


def best_cells(
    weights: np.ndarray, n_best: int, least: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `(rows, columns, values)` of each row's top `n_best` cells >= `least`; ties go to the earlier column."""
    n_best = min(n_best, weights.shape[1])
    cutoffs = np.maximum(np.partition(weights, -n_best, axis=1)[:, [-n_best]], least)
    rows, columns = np.divmod(np.flatnonzero(weights >= cutoffs), weights.shape[1])
    values = weights[rows, columns]
    top_indices = np.lexsort((-values, rows))[
        np.arange(len(rows)) - np.searchsorted(rows, rows) < n_best
    ]
    return rows[top_indices], columns[top_indices], values[top_indices]


def _build_chains(members: pa.Table, n_gains: int) -> dict[int, np.ndarray]:
    """Build one matrix per tree with each member's wide node at each depth, or -1 where it has none."""
    member_indices = pc.list_parent_indices(
        members["signature"].combine_chunks()
    ).to_numpy()
    codes = pc.list_flatten(members["signature"]).to_numpy()
    trees = pc.list_flatten(members["trees"]).to_numpy()
    chains = {}
    for tree in np.unique(trees):
        in_tree = trees == tree
        chains[tree] = np.full((len(members), n_gains // 2), -1, dtype=np.int64)
        chains[tree][member_indices[in_tree], codes[in_tree] % n_gains // 2] = codes[
            in_tree
        ]
    return chains
