"""Executor-side sorting of one shard of a graph's edges into adjacency lists (see `operators.shard_tables`)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinwalk.functions import parcels
from kinwalk.functions.list_shards import pack_pieces
from kinwalk.functions.shipping import register_module_by_value

register_module_by_value(__name__)

_NUMERIC_COLUMNS = [
    "weight",
    "length",
    "node_start",
    "node_total",
    "node_id",
    "via_start",
    "via_total",
    "via_id",
]
INDEXED_EDGES_SCHEMA = ", ".join(
    ["node string", "via string", *(f"{name} bigint" for name in _NUMERIC_COLUMNS)]
)
_ENTRIES_PER_CHUNK = 100_000


class AdjacencyListSorter(NamedTuple):
    """Builds adjacency lists sharded by vertex id modulo `n_shards`. A via's extra replicas use the next shards."""

    n_nodes: int
    n_shards: int
    lane_length: int
    repeats_weight_both_hops: bool

    def deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deduplicate all `(shard, via, node, node_id, node_total)` edges of a via shard and emit them as messages.

        Messages with `for_nodes` set are routed to the node shards, and the rest to the via replicas.
        """
        if not (buffered := list(filter(len, batches))):
            return
        edges = self._placed_by_via(pa.concat_batches(buffered))
        buffered.clear()
        for target_shard, rows in parcels.split(
            edges, edges["node_id"].to_numpy() % self.n_shards
        ):
            yield parcels.parcel(target_shard, rows).append_column(
                "for_nodes", pa.array([True])
            )
        shard = edges["via_id"][0].as_py()
        n_replicas = self._n_lanes(edges)
        entries = edges.select(
            ["via_id", "via", "node_id", "node", "node_total", "length"]
        )
        for replica in range(n_replicas.max()):
            message = parcels.parcel(
                (shard + replica) % self.n_shards, entries.filter(n_replicas > replica)
            )
            yield message.append_column("for_nodes", pa.array([False]))

    def via_pieces(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, entries in _sort_message_rows(batches, "via_id", "node_id"):
            yield from _build_shard_chunks(shard, entries)

    def node_pieces(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard, edges in _sort_message_rows(batches, "node_id", "via"):
            routing_columns = {
                "via_shard": edges["via_id"].to_numpy() % self.n_shards,
                "n_lanes": self._n_lanes(edges),
            }
            entries = {
                name: edges[name] for name in ("node_id", "node", "weight", "via_id")
            }
            entries |= {
                name: values.astype(np.int32)
                for name, values in routing_columns.items()
            }
            yield from _build_shard_chunks(shard, pa.record_batch(entries))

    def _placed_by_via(self, edges: pa.RecordBatch) -> pa.RecordBatch:
        vias = edges["via"].dictionary_encode()
        # Assign ids in name order so that task retries produce the same ids regardless of row order.
        via_rank = np.argsort(pc.sort_indices(vias.dictionary).to_numpy())[
            vias.indices.to_numpy()
        ]
        keys = via_rank * self.n_nodes + edges["node_id"].to_numpy()
        order = np.argsort(keys)
        run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        edges, via_rank, weight = (
            edges.take(order[run_starts]),
            via_rank[order[run_starts]],
            np.diff(run_starts, append=len(keys)),
        )
        length = weight if self.repeats_weight_both_hops else np.ones_like(weight)
        start, total = _compute_list_positions(via_rank, length)
        columns = {
            name: edges[name] for name in ("node", "via", "node_id", "node_total")
        }
        columns |= {
            "weight": weight,
            "length": length,
            "via_start": start,
            "via_total": total,
        }
        return pa.record_batch(
            columns | {"via_id": via_rank * self.n_shards + edges["shard"][0].as_py()}
        )

    def _n_lanes(self, edges: pa.RecordBatch) -> np.ndarray:
        return np.minimum(
            -(-edges["via_total"].to_numpy() // self.lane_length), self.n_shards
        )


def placed_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode a node shard's messages into edge rows with their offsets in both endpoints' adjacency lists."""
    for _, edges in _sort_message_rows(batches, "node_id", "via"):
        start, _ = _compute_list_positions(
            edges["node_id"].to_numpy(), edges["weight"].to_numpy()
        )
        indexed_edges = edges.append_column("node_start", pa.array(start)).select(
            ["node", "via", *_NUMERIC_COLUMNS]
        )
        yield from pa.table(indexed_edges).to_batches(_ENTRIES_PER_CHUNK)


def _sort_message_rows(
    batches: Iterable[pa.RecordBatch], *sort_keys: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the messages' common target shard and their sorted rows, or nothing if there are no messages."""
    if messages := list(parcels.deserialize_messages(batches)):
        target_shard, rows = messages[0][0], pa.concat_batches(
            [rows for _, rows in messages]
        )
        messages.clear()
        rows = rows.sort_by([(name, "ascending") for name in sort_keys])
        yield target_shard, rows


def _build_shard_chunks(
    shard: int, entries: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    shard_entries = entries.append_column(
        "shard", pa.array(np.full(len(entries), shard, np.int32))
    )
    return pack_pieces(pa.table(shard_entries).to_batches(_ENTRIES_PER_CHUNK))


def _compute_list_positions(
    vertex_ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's offset in its adjacency list and that list's length. Entries must be sorted by vertex."""
    is_first = np.diff(vertex_ids, prepend=-1) != 0
    offsets = lengths.cumsum() - lengths
    list_starts = np.flatnonzero(is_first)
    list_idx = is_first.cumsum() - 1
    return (
        offsets - offsets[list_starts][list_idx],
        np.add.reduceat(lengths, list_starts)[list_idx],
    )
