"""Sharded adjacency lists of a graph's vias, and the executor-side second hop of a walk step within a shard.

A shard is stored as a few `(piece, entries)` rows, each a chunk of serialized Arrow data. A task loads these first,
then streams the walkers that reached the shard's vias, so it holds one shard and one batch of walkers at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinwalk.functions import bitmaps
from kinwalk.functions.packed_lists import (
    parse_draw_digests,
    draw_free_positions,
    merge_walkers,
)
from kinwalk.functions.shipping import register_module_by_value

register_module_by_value(__name__)

CHUNK_SCHEMA = "shard int, piece int, entries binary"
# Odd multiplier for 64-bit Fibonacci hashing.
_HASH_MULTIPLIER = 0x61C8864680B583EB


def pack_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize one shard into chunks. Rows must carry the shard id in `shard` and be in adjacency list order."""
    for chunk_id, batch in enumerate(filter(len, batches)):
        entries = pa.array([serialize_batch(batch.drop_columns("shard"))], pa.binary())
        yield pa.record_batch(
            {
                "shard": batch["shard"][:1],
                "piece": np.int32([chunk_id]),
                "entries": entries,
            }
        )


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_bytes(packed: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        packed.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def read_leading_tables(
    batches: Iterable[pa.RecordBatch], column: str
) -> tuple[list[pa.Table], Iterator[pa.RecordBatch]]:
    """Deserialize the `serialize_batch` payloads in `column` of the leading rows.

    Return the tables and an iterator over the remaining rows, where `column` is null.
    """
    batches, tables = iter(batches), []
    for batch in batches:
        payloads = batch[column].drop_null()
        tables += [pa.table(from_bytes(payload)) for payload in payloads]
        if len(payloads) < len(batch):
            return tables, chain([batch.slice(len(payloads))], batches)
    return tables, batches


def move_in_shard(
    batches: Iterable[pa.RecordBatch], n_nodes: int, avoiding: bool
) -> Iterator[pa.RecordBatch]:
    """Load a shard from the leading chunks and move the walkers that follow. A walker's rows must be contiguous."""
    chunks, arrivals = read_leading_tables(batches, "entries")
    if not chunks:
        return
    shard = AdjacencyShard(pa.concat_tables(chunks), n_nodes)
    chunks.clear()
    for walkers, history in merge_walkers(arrivals):
        via_id = walkers["via_id"].to_numpy()
        draw = parse_draw_digests(walkers["second_hop"])
        run_idx, is_stuck = shard.aim(
            via_id, draw, history if avoiding else history[:0]
        )
        yield pa.record_batch(
            {
                "tree": walkers["tree"],
                "depth": walkers["depth"],
                "child": walkers["node"],
                "via": walkers["via"],
                "parent": shard.names.take(pa.array(run_idx, mask=is_stuck)),
                "parent_id": pa.array(shard.keys[run_idx] % n_nodes, mask=is_stuck),
                "parent_degree": pa.array(shard.degrees[run_idx], mask=is_stuck),
                "history": history,
                "is_link": np.ones(len(walkers), bool),
            }
        )


class AdjacencyShard:
    """Concatenated adjacency lists. A *run* is a node's range of positions in a via's list, keyed by (via, node)."""

    def __init__(self, entries: pa.Table, n_nodes: int):
        via_id = entries["via_id"].to_numpy()
        is_list_start = np.append(True, via_id[1:] != via_id[:-1])
        self._n_nodes = n_nodes
        self._via_ids = via_id[is_list_start]
        self._run_starts = np.append(0, entries["length"].to_numpy().cumsum())
        self._list_starts = self._run_starts[np.append(is_list_start, True)]
        self.keys = (is_list_start.cumsum() - 1) * n_nodes + entries[
            "node_id"
        ].to_numpy()
        self.names = entries["node"].combine_chunks()
        self.degrees = entries["node_total"].to_numpy()
        # Few visited nodes are in the via's list, so a single-hash Bloom filter skips the search for most misses.
        self._n_bits = len(self.keys).bit_length() + 3
        self._may_hold = np.zeros(1 << self._n_bits, bool)
        self._may_hold[self._slots(self.keys)] = True

    def aim(
        self, via_id: np.ndarray, draw: np.ndarray, visited: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a position not excluded by `visited` for each walker. Return its run and a dead-end mask."""
        via_idx = search_in_order(self._via_ids, via_id)
        list_start = self._list_starts[via_idx]
        list_end = self._list_starts[via_idx + 1]
        walker, visited_ids = bitmaps.unpack_visits(
            pc.list_parent_indices(visited).to_numpy(), visited.flatten().to_numpy()
        )
        keys = via_idx[walker] * self._n_nodes + visited_ids
        candidates = np.flatnonzero(self._may_hold[self._slots(keys)])
        walker = walker[candidates]
        keys = keys[candidates]
        run_idx = search_in_order(self.keys[:-1], keys)
        found = np.flatnonzero(self.keys[run_idx] == keys)
        walker = walker[found]
        start = self._run_starts[run_idx[found]]
        stop = self._run_starts[run_idx[found] + 1]
        pos, is_stuck = draw_free_positions(
            draw,
            list_end - list_start,
            walker,
            start - list_start[walker],
            stop - start,
        )
        return (
            search_in_order(
                self._run_starts, list_start + np.where(is_stuck, 0, pos), "right"
            )
            - 1,
            is_stuck,
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _HASH_MULTIPLIER) >> (64 - self._n_bits)


def search_in_order(
    sorted_values: np.ndarray, queries: np.ndarray, side: str = "left"
) -> np.ndarray:
    """Equivalent to `np.searchsorted`, but looks up the queries in sorted order for cache locality."""
    order = np.argsort(queries)
    positions = np.empty(len(queries), np.int64)
    positions[order] = np.searchsorted(sorted_values, queries[order], side)
    return positions
