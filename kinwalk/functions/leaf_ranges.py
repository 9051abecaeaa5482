"""Executor-side scan of one size-bounded band of leaves (see `operators.wide_scan`).

In depth-first order, the leaves under a tree node form a contiguous range, and the ranges along a path are nested.
Each source is scored in two passes. The first sums quantized (rounded-up) credits, using one or two bytes per leaf,
and prunes all but a few candidates. The second computes exact weights for those candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinwalk.functions.leaf_runs import to_weight_array
from kinwalk.functions.list_shards import read_leading_tables, serialize_batch
from kinwalk.functions.shipping import register_module_by_value

register_module_by_value(__name__)

PACKED_TREE = "band int, packed binary"
_N_STRIPES = 1024
_LEAST_LEVELS = 20
# A node is large if it covers this fraction of a band. Credits from it up to the root are cached for all its sources.
_LARGE_SHARE = 1 / 64
_LAID_OUT_BYTES = 160 << 20


def pack_tree(rows: pa.Table) -> pa.Table:
    """Serialize the `(band, tree, leaf, path)` rows of one band and tree to a row of sorted leaves and node ranges."""
    paths = rows["path"].combine_chunks()
    encoded_nodes = paths.flatten().dictionary_encode()
    step_mask = _valid_step_mask(paths, pc.max(paths.value_lengths()).as_py())
    nodes = np.full(step_mask.shape, -1, np.int32)
    nodes[step_mask] = encoded_nodes.indices.to_numpy()
    order = np.lexsort(nodes.T)
    nodes = nodes[order].T
    levels, start = np.nonzero((np.diff(nodes, prepend=-1) != 0) & (nodes >= 0))
    _, last = np.nonzero((np.diff(nodes, append=-1) != 0) & (nodes >= 0))
    keys = _node_keys(nodes[levels, start], levels)
    key_order = np.argsort(keys)
    arrays = {
        "leaves": rows["leaf"].combine_chunks().take(order),
        "names": encoded_nodes.dictionary,
        "keys": keys[key_order],
        "starts": start[key_order].astype(np.int32),
        "ends": last[key_order].astype(np.int32) + 1,
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    packed = serialize_batch(
        pa.record_batch({"tree": [rows["tree"][0].as_py()], **columns})
    )
    return pa.table(
        {"band": rows["band"][:1], "packed": pa.array([packed], pa.binary())}
    )


def best_in_band(
    batches: Iterable[pa.RecordBatch], credits: np.ndarray, k: int, with_self: bool
) -> Iterator[pa.RecordBatch]:
    """Yield `(src, offers)` with each source's top `k` leaves in the band, ranked by weight and then id.

    The input holds the band's serialized trees followed by `(src, ways)` rows. `ways` lists a source's
    `(tree, path)` pairs, and `credits[depth, height]` is the weight added when two paths merge at that depth.
    """
    trees, sources = read_leading_tables(batches, "packed")
    band_index = _BandIndex(trees, credits)
    trees.clear()
    for batch in filter(len, sources):
        yield pa.record_batch(
            {"src": batch["src"], "offers": band_index.offers(batch, k, with_self)}
        )


class _BandIndex:
    """Index over the concatenated leaves of all trees in a band, with leaf ids assigned in name order."""

    def __init__(self, trees: list[pa.Table], credits: np.ndarray):
        leaves = pa.chunked_array(
            [tree["leaves"][0].values for tree in trees], pa.string()
        )
        leaves = leaves.combine_chunks().dictionary_encode()
        name_order = pc.sort_indices(leaves.dictionary).to_numpy()
        self._names = leaves.dictionary.take(name_order)
        self._ids = np.argsort(name_order)[leaves.indices.to_numpy()]
        self._places = np.full((len(self._names), len(trees)), -1, np.int32)
        self._credits = credits
        self._trees = {}
        self._laid_out = {}
        offset = 0
        for tree_idx, tree in enumerate(trees):
            keys, starts, ends = (
                tree[name][0].values.to_numpy() for name in ("keys", "starts", "ends")
            )
            self._trees[tree["tree"][0].as_py()] = (
                tree["names"][0].values,
                keys,
                offset + starts,
                offset + ends,
            )
            positions = offset + np.arange(len(tree["leaves"][0]))
            self._places[self._ids[positions], tree_idx] = positions
            offset += len(positions)
        dtype = np.min_scalar_type(len(trees) * _LEAST_LEVELS)
        scale = -(
            -int(credits.max()) // (int(np.iinfo(dtype).max) // max(len(trees), 1))
        )
        self._rough = (-(-credits // scale)).astype(dtype)
        self._totals = np.zeros(
            (len(self._names) // _N_STRIPES + 1) * _N_STRIPES, dtype
        )

    def offers(self, sources: pa.RecordBatch, k: int, with_self: bool) -> pa.ListArray:
        tree_paths = sources["ways"].flatten()
        max_depth = len(self._credits) - 1
        src_idx = np.arange(len(sources)).repeat(
            sources["ways"].value_lengths().to_numpy()
        )
        starts, ends = self._ranges(tree_paths)
        order = np.lexsort((starts[:, -1], src_idx))
        in_band = order[ends[order, -1] > 0]
        starts = starts[in_band]
        ends = ends[in_band]
        heights = tree_paths.field("path").value_lengths().to_numpy()[in_band]
        # A path splits its root's leaves into runs whose merge depth falls, then rises. A final 0 means no merge.
        bounds = np.hstack([starts[:, ::-1], ends])
        depths = np.append(np.abs(np.arange(1 - max_depth, max_depth)) + 1, 0)
        credits = self._credits[depths].T[heights]
        quantized = self._rough[depths].T[heights]
        n_small = (ends - starts < _LARGE_SHARE * len(self._names)).sum(axis=1)
        shared = np.minimum(
            quantized,
            np.take_along_axis(quantized, max_depth - 1 + n_small[:, None], axis=1),
        )[:, :-1]
        residual = quantized[:, :-1] - shared
        lengths = np.diff(bounds) * (depths[:-1] <= n_small[:, None])
        residual_starts = starts[np.arange(len(in_band)), n_small - 1].tolist()
        n_small = n_small.tolist()

        totals, top_ids, weights = self._totals, [], []
        src_ids = pc.index_in(sources["src"], self._names).to_pylist()
        for src_id, (start, end) in zip(
            src_ids,
            pairwise(np.searchsorted(src_idx[in_band], range(len(sources) + 1))),
        ):
            totals.fill(0)
            for i in range(start, end):
                if n_small[i] < max_depth:
                    totals += self._lay_out(
                        (starts[i, n_small[i]], n_small[i]), bounds[i], shared[i]
                    )
                leaf_credits = residual[i].repeat(lengths[i])
                totals[
                    self._ids[
                        residual_starts[i] : residual_starts[i] + len(leaf_credits)
                    ]
                ] += leaf_credits
            if src_id is not None and not with_self:
                totals[src_id] = 0
            candidates = _top_k_candidates(totals, k, slack=int(end - start))
            runs = (
                bounds[start:end]
                .ravel()
                .searchsorted(self._places.take(candidates, axis=0), "right")
                - 1
            )
            exact_weights = credits[start:end].ravel()[runs].sum(axis=1)
            top_k = np.argsort(-exact_weights, kind="stable")[:k]
            top_ids.append(candidates[top_k])
            weights.append(exact_weights[top_k])
        columns = [
            self._names.take(np.concatenate(top_ids)),
            to_weight_array(np.concatenate(weights)),
        ]
        offsets = np.cumsum([0, *map(len, top_ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, ["dst", "weight"])
        )

    def _lay_out(
        self, node: tuple[int, int], bounds: np.ndarray, credits: np.ndarray
    ) -> np.ndarray:
        """Expand per-run `credits` to a dense array indexed by leaf id. Results are cached up to a memory limit."""
        if (dense_credits := self._laid_out.get(node)) is None:
            dense_credits = np.zeros_like(self._totals)
            dense_credits[self._ids[bounds[0] : bounds[-1]]] = credits.repeat(
                np.diff(bounds)
            )
            if len(self._laid_out) * dense_credits.nbytes < _LAID_OUT_BYTES:
                self._laid_out[node] = dense_credits
        return dense_credits

    def _ranges(self, ways: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of the leaf range under each node, indexed by path and depth."""
        trees = ways.field("tree").to_numpy()
        paths = ways.field("path")
        max_depth = len(self._credits) - 1
        starts, ends = np.zeros((2, len(ways), max_depth), np.int32)
        for tree, (names, keys, node_starts, node_ends) in self._trees.items():
            rows = np.flatnonzero(trees == tree)
            paths_in_tree = paths.take(rows)
            path_idx, levels = np.nonzero(_valid_step_mask(paths_in_tree, max_depth))
            lookup_keys = _node_keys(
                pc.index_in(paths_in_tree.flatten(), names).fill_null(-1).to_numpy(),
                levels,
            )
            node_idx = np.searchsorted(keys[:-1], lookup_keys)
            found = keys[node_idx] == lookup_keys
            cells = rows[path_idx[found]], levels[found]
            starts[cells], ends[cells] = (
                node_starts[node_idx[found]],
                node_ends[node_idx[found]],
            )
        # Nodes with no leaves in this band get an empty range. Depths above the root reuse the root's range.
        innermost = starts.max(axis=1, keepdims=True)
        starts = np.minimum.accumulate(np.where(ends > 0, starts, innermost), axis=1)
        return starts, np.maximum.accumulate(
            np.where(ends > 0, ends, innermost), axis=1
        )


def _top_k_candidates(totals: np.ndarray, k: int, slack: int) -> np.ndarray:
    """Return the indices that could be in the top `k`, given totals that overestimate by less than `slack`."""
    # Each stripe's maximum comes from a different index, so the k-th largest is a lower bound on the k-th best total.
    stripes = totals.reshape(-1, _N_STRIPES)
    stripe_max = stripes.max(axis=0).astype(np.int64)
    threshold = (
        max(int(np.partition(stripe_max, -k)[-k]) - slack, 0) if k <= _N_STRIPES else 0
    )
    stripe_idx = np.flatnonzero(stripe_max > threshold)
    row, column = np.divmod(
        np.flatnonzero(stripes.take(stripe_idx, axis=1) > threshold),
        max(len(stripe_idx), 1),
    )
    return row * _N_STRIPES + stripe_idx[column]


def _valid_step_mask(paths: pa.ListArray, max_depth: int) -> np.ndarray:
    return np.arange(max_depth) < paths.value_lengths().to_numpy()[:, None]


def _node_keys(names: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return (names.astype(np.int64) << 16) + levels
