"""Executor-side scoring of one size-bounded bucket of packed roots (see `operators.root_groups`)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinwalk.functions import parcels
from kinwalk.functions.group_sums import spans
from kinwalk.functions.shipping import register_module_by_value

register_module_by_value(__name__)

# Output columns after `src`. `n_met` is the partner count before top-k truncation.
PARTNER_SCHEMA = "n_met bigint, partners array<struct<dst string, weight {}, score double, trees_met int>>"
DEPTHS_SCHEMA = "depths array<array<int>>"


def to_weight_array(weights: np.ndarray) -> pa.Array:
    """Convert weights to Arrow: fixed-width integers to `bigint`, Python integers to `decimal(38, 0)`."""
    return (
        pa.array(weights.tolist(), pa.decimal128(38))
        if weights.dtype == object
        else pa.array(weights, pa.int64())
    )


class BucketScorer:
    """Computes the top `k` partners of each source in a bucket in rank order, or all partners if `k` is None.

    `credits[depth, height]` is the weight added when two paths merge at that depth, and the score is the total
    weight divided by `divisor`. `with_depths` adds a column listing each partner's merge depths with the source.
    """

    def __init__(
        self,
        credits: np.ndarray,
        divisor: float,
        with_self: bool,
        k: int | None,
        min_weight: int,
        with_depths: bool = False,
    ):
        self._credits = credits
        self._divisor = divisor
        self._with_self = with_self
        self._k = k
        self._min_weight = min_weight
        self._with_depths = with_depths

    def score_leaves(self, rows: pa.Table) -> pa.Table:
        """Score the leaves whose `buckets` entry matches this bucket."""
        roots = _RootLeaves(rows)
        positions = np.flatnonzero(
            _flatten_column(rows, "buckets").to_numpy() == rows["bucket"][0].as_py()
        )
        return self._score(roots, positions, roots.ids[positions], roots.names)

    def score_parcels(self, messages: pa.Table) -> pa.Table:
        """Deserialize the roots in `messages` and score the leaves flagged by `is_source`."""
        rows = pa.Table.from_batches(parcels.contents(messages.to_batches()))
        roots = _RootLeaves(rows)
        positions = np.flatnonzero(
            _flatten_column(rows, "is_source").to_numpy(zero_copy_only=False)
        )
        return self._score(roots, positions, roots.ids[positions], roots.names)

    def score_bags(self, rows: pa.Table) -> pa.Table:
        """Score the owners of the `(owner, leaf)` queries in each root's `asks` column."""
        roots = _RootLeaves(rows)
        queries = _flatten_column(rows, "asks")
        root_idx = pc.list_parent_indices(rows["asks"].combine_chunks()).to_numpy()
        owners = queries.field("owner").dictionary_encode()
        positions = roots.places_of(root_idx, queries.field("leaf"))
        return self._score(
            roots,
            positions,
            owners.indices.to_numpy().astype(np.int64),
            owners.dictionary,
        )

    def _score(
        self,
        roots: _RootLeaves,
        positions: np.ndarray,
        owners: np.ndarray,
        owner_names: pa.Array,
    ) -> pa.Table:
        """Rank the sources in chunks, because their pairwise merges use far more memory than the roots."""
        order = np.argsort(owners, kind="stable")
        positions, owners = positions[order], owners[order]
        bounds = np.append(np.flatnonzero(np.diff(owners, prepend=-1)), len(owners))
        merge_counts = np.add.reduceat(
            roots.sizes[roots.root_of[positions]], bounds[:-1]
        )
        chunks = [
            slice(bounds[first], bounds[last]) for first, last in spans(merge_counts)
        ] or [slice(None)]
        return pa.concat_tables(
            self._rank(roots, positions[chunk], owners[chunk], owner_names)
            for chunk in chunks
        )

    def _rank(
        self,
        roots: _RootLeaves,
        positions: np.ndarray,
        owners: np.ndarray,
        owner_names: pa.Array,
    ) -> pa.Table:
        src, dst, weights, trees_met, starts, credit_idx = self._add_up(
            roots, positions, owners
        )
        sources = np.unique(owners)
        src_starts = np.searchsorted(src, sources)
        n_partners = np.diff(src_starts, append=len(src))
        lengths, selected = n_partners, slice(None)
        if self._k is not None:
            # Pairs are already in id order, so a stable sort by source and weight breaks ties by id.
            unique_weights = np.unique(weights)
            ranked = np.argsort(
                src * len(unique_weights) - np.searchsorted(unique_weights, weights),
                kind="stable",
            )
            lengths = np.minimum(n_partners, self._k)
            src_idx, rank = _runs(lengths)
            selected = ranked[src_starts[src_idx] + rank]
        scores = weights[selected].astype(np.float64) / self._divisor
        partners = pa.StructArray.from_arrays(
            [
                roots.names.take(dst[selected]),
                to_weight_array(weights[selected]),
                scores,
                trees_met[selected],
            ],
            ["dst", "weight", "score", "trees_met"],
        )
        partner_lists = pa.ListArray.from_arrays(
            np.append(0, lengths.cumsum()).astype(np.int32), partners
        )
        columns = {
            "src": owner_names.take(sources),
            "n_met": n_partners,
            "partners": partner_lists,
        }
        if self._with_depths:
            pair_idx, merge_idx = _runs(trees_met[selected])
            depths = (
                credit_idx[starts[selected][pair_idx] + merge_idx] // len(self._credits)
            ).astype(np.int32)
            pair_depths = pa.ListArray.from_arrays(
                np.append(0, trees_met[selected].cumsum()).astype(np.int32), depths
            )
            columns["depths"] = pa.ListArray.from_arrays(
                partner_lists.offsets, pair_depths
            )
        return pa.table(columns)

    def _add_up(
        self, roots: _RootLeaves, positions: np.ndarray, owners: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Aggregate merges by pair, returning source, partner, weight and merge count, sorted by the two ids.

        Also return the offset of each pair's first merge and every merge's flat index into `credits`.
        """
        # Encode each merge as one integer key, (source, partner, depth, height), so a single sort groups
        # the pairs. A merge at depth 0 sorts first and flags the source's own leaf for exclusion.
        n_names = len(roots.names)
        n_credits = self._credits.size
        n_heights = len(self._credits)
        base_keys = (
            owners * n_names * n_credits + roots.heights[roots.root_of[positions]]
        )
        merge_keys = [
            (base_keys[query_idx] + roots.ids[dst_pos] * n_credits + depth * n_heights)[
                roots.is_target[dst_pos]
            ]
            for query_idx, dst_pos, depth in (
                (slice(None), positions, int(self._with_self)),
                roots.look(positions, direction=1),
                roots.look(positions, direction=-1),
            )
        ]
        pairs, credit_idx = np.divmod(np.sort(np.concatenate(merge_keys)), n_credits)
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        weights = np.add.reduceat(self._credits.ravel()[credit_idx], starts)
        n_merges = np.diff(starts, append=len(pairs)).astype(np.int32)
        valid = (credit_idx[starts] >= n_heights) & (weights >= self._min_weight)
        return (
            *np.divmod(pairs[starts[valid]], n_names),
            weights[valid],
            n_merges[valid],
            starts[valid],
            credit_idx,
        )


class _RootLeaves:
    """Concatenated leaves of several roots. A *position* is an index into them; ids are assigned in name order."""

    def __init__(self, rows: pa.Table):
        leaves = _flatten_column(rows, "leaves").dictionary_encode()
        name_order = pc.sort_indices(leaves.dictionary).to_numpy()
        self.names = leaves.dictionary.take(name_order)
        self.ids = np.argsort(name_order)[leaves.indices.to_numpy()]
        self.splits = _flatten_column(rows, "splits").to_numpy()
        self.is_target = _flatten_column(rows, "is_target").to_numpy(
            zero_copy_only=False
        )
        self.heights = rows["height"].to_numpy()
        self.sizes = pc.list_value_length(rows["leaves"]).to_numpy()
        self.root_of, self.n_before = _runs(self.sizes)

    def look(
        self, positions: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scan from each position to one end of its root. Return the query index, leaf position and merge depth."""
        n_before = self.n_before[positions]
        query_idx, step = _runs(
            n_before
            if direction < 0
            else self.sizes[self.root_of[positions]] - n_before - 1
        )
        dst_pos = positions[query_idx] + direction * (step + 1)
        # Offset each run above the previous one so the running maximum resets at run boundaries.
        offset = query_idx << 16
        return (
            query_idx,
            dst_pos,
            np.maximum.accumulate(self.splits[dst_pos + (direction < 0)] + offset)
            - offset,
        )

    def places_of(self, root_idx: np.ndarray, leaves: pa.Array) -> np.ndarray:
        keys = self.root_of * len(self.names) + self.ids
        lookup_keys = (
            root_idx * len(self.names) + pc.index_in(leaves, self.names).to_numpy()
        )
        order = np.argsort(keys)
        return order[np.searchsorted(keys, lookup_keys, sorter=order)]


def _flatten_column(rows: pa.Table, column: str) -> pa.Array:
    return pc.list_flatten(rows[column]).combine_chunks()


def _runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and offset within its run, for consecutive runs of the given lengths."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - (lengths.cumsum() - lengths)[run_idx]
