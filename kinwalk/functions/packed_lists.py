"""Adjacency lists for graphs small enough to broadcast, and the executor-side lookups for a walk step.

The lists store the positions from `operators.walk_index` as arrays. They are sent to the executors once, whereas
Spark would rebuild the build side of a broadcast join at every depth.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinwalk.functions.shipping import register_module_by_value

register_module_by_value(__name__)

MOVES_SCHEMA = """tree int, depth int, child string, via string, parent string, parent_id bigint, parent_degree bigint,
    history array<bigint>, is_link boolean"""


class PackedAdjacencyLists(NamedTuple):
    """Adjacency lists in compressed sparse row (CSR) form, with nodes and vias indexed in id order.

    A *run* is a node's range of positions in a via's list.
    """

    node_ids: np.ndarray
    node_names: pa.Array
    via_names: pa.Array
    exit_starts: np.ndarray
    exits: np.ndarray
    target_starts: np.ndarray
    targets: np.ndarray
    run_keys: np.ndarray
    run_starts: np.ndarray
    run_lengths: np.ndarray

    @classmethod
    def of(cls, edges: pa.Table) -> PackedAdjacencyLists:
        """Build the adjacency lists from distinct edges and their positions."""
        numeric_cols = (
            "node_id",
            "via_id",
            "node_start",
            "via_start",
            "weight",
            "length",
        )
        node_id, via_id, node_start, via_start, weight, length = (
            edges[name].to_numpy() for name in numeric_cols
        )
        node_ids, node_rows, node_idx = np.unique(
            node_id, return_index=True, return_inverse=True
        )
        _, via_rows, via_idx = np.unique(via_id, return_index=True, return_inverse=True)
        keys = via_idx * len(node_ids) + node_idx
        key_order = np.argsort(keys)
        return cls(
            node_ids,
            edges["node"].take(node_rows).combine_chunks(),
            edges["via"].take(via_rows).combine_chunks(),
            *_flatten_lists(node_idx, node_start, weight, via_idx),
            *_flatten_lists(via_idx, via_start, length, node_idx),
            keys[key_order],
            via_start[key_order],
            length[key_order],
        )

    def moves(
        self, arrivals: Iterable[pa.RecordBatch], avoiding: bool
    ) -> Iterator[pa.RecordBatch]:
        """Merge each walker's contiguous rows and move it using its two draw digests. `exit` overrides the first."""
        for walkers, history in merge_walkers(arrivals):
            node_idx = np.searchsorted(self.node_ids, walkers["node_id"].to_numpy())
            sampled_exit = parse_draw_digests(walkers["first_hop"]) % self._degree(
                node_idx
            )
            via_idx = self.exits[
                self.exit_starts[node_idx]
                + pc.coalesce(walkers["exit"], sampled_exit).to_numpy()
            ]
            pos, is_stuck = self._aim(
                via_idx,
                parse_draw_digests(walkers["second_hop"]),
                history if avoiding else history[:0],
            )
            parent_idx = self.targets[
                self.target_starts[via_idx] + np.where(is_stuck, 0, pos)
            ]
            yield pa.record_batch(
                {
                    "tree": walkers["tree"],
                    "depth": walkers["depth"],
                    "child": self.node_names.take(node_idx),
                    "via": self.via_names.take(via_idx),
                    "parent": self.node_names.take(pa.array(parent_idx, mask=is_stuck)),
                    "parent_id": pa.array(self.node_ids[parent_idx], mask=is_stuck),
                    "parent_degree": pa.array(self._degree(parent_idx), mask=is_stuck),
                    "history": history,
                    "is_link": np.ones(len(walkers), bool),
                }
            )

    def _degree(self, node_idx: np.ndarray) -> np.ndarray:
        return self.exit_starts[node_idx + 1] - self.exit_starts[node_idx]

    def _aim(
        self, via_idx: np.ndarray, draw: np.ndarray, visited: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a position not excluded by `visited` from each walker's via. Also return a dead-end mask."""
        walker = pc.list_parent_indices(visited).to_numpy().astype(np.int64)
        keys = via_idx[walker] * len(self.node_ids) + np.searchsorted(
            self.node_ids, visited.flatten().to_numpy()
        )
        run_idx = np.searchsorted(self.run_keys[:-1], keys)
        found = np.flatnonzero(self.run_keys[run_idx] == keys)
        walker = walker[found]
        run_idx = run_idx[found]
        n_positions = self.target_starts[via_idx + 1] - self.target_starts[via_idx]
        return draw_free_positions(
            draw,
            n_positions,
            walker,
            self.run_starts[run_idx],
            self.run_lengths[run_idx],
        )


def merge_walkers(
    arrivals: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Collapse each walker's contiguous rows into one, concatenating their histories and appending the current node."""
    for batch in _rebatch_by_walker(arrivals):
        walker_starts = _find_walker_starts(batch)
        walkers = batch.drop_columns("history").take(walker_starts)
        n_visits = np.add.reduceat(
            pc.list_value_length(batch["history"]).to_numpy(), walker_starts
        )
        visits = np.insert(
            batch["history"].flatten().to_numpy(),
            n_visits.cumsum(),
            walkers["node_id"].to_numpy(),
        )
        yield walkers, pa.ListArray.from_arrays(
            _starts(n_visits + 1).astype(np.int32), visits
        )


def draw_free_positions(
    draw: np.ndarray,
    n_positions: np.ndarray,
    walker: np.ndarray,
    run_starts: np.ndarray,
    run_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a non-excluded position out of each walker's `n_positions`. Also return a mask of walkers with none.

    The last three arrays have one entry per visit. Each visit excludes one position of its run, up to the run length.
    """
    _, first_idx, n_visits = np.unique(
        walker * n_positions.max() + run_starts, return_index=True, return_counts=True
    )
    walker = walker[first_idx]
    n_excluded = np.minimum(n_visits, run_lengths[first_idx])
    total_excluded = _totals(walker, n_excluded, len(draw))
    n_free = n_positions - total_excluded
    rank = draw % np.maximum(n_free, 1)
    n_free_before = run_starts[first_idx] - (
        _starts(n_excluded)[:-1] - _starts(total_excluded)[walker]
    )
    return (
        rank + _totals(walker, n_excluded * (n_free_before <= rank[walker]), len(draw)),
        n_free == 0,
    )


def parse_draw_digests(digests: pa.Array) -> np.ndarray:
    """Parse the first 15 digits of each 32-digit hex digest as an integer."""
    words = np.frombuffer(
        bytes.fromhex("".join(digests.to_numpy(zero_copy_only=False))), ">u8"
    )
    return (words[::2] >> 4).astype(np.int64)


def _flatten_lists(
    list_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Expand run-length encoded lists into CSR offsets and values."""
    order = np.lexsort((starts, list_ids))
    return _starts(_totals(list_ids, lengths, 0)), np.repeat(
        values[order], lengths[order]
    )


def _totals(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.bincount(group_ids, values, n_groups).astype(np.int64)


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, lengths.cumsum())


def _find_walker_starts(batch: pa.RecordBatch) -> np.ndarray:
    key_changes = [
        np.diff(batch[name].to_numpy()) != 0 for name in ("node_id", "tree", "depth")
    ]
    return np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))


def _rebatch_by_walker(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no walker is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*buffered, batch])
        last_start = _find_walker_starts(batch)[-1]
        if last_start:
            yield batch.slice(0, last_start)
        buffered = [batch.slice(last_start)]
    yield from buffered
