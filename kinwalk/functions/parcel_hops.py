"""Executor-side hops for walkers shuffled as serialized messages, or parcels (see `operators.parcel_walk`)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinwalk.functions import parcels
from kinwalk.functions.bulk_draws import draw_numbers
from kinwalk.functions.draws import NODE_HOP, VIA_HOP
from kinwalk.functions.list_shards import (
    AdjacencyShard,
    read_leading_tables,
    serialize_batch,
)
from kinwalk.functions.shipping import register_module_by_value

register_module_by_value(__name__)

# Each row holds either a message of arrivals, with their total history length in `n_visits`, or the attempted steps.
HOP_OUTPUT_SCHEMA = "address bigint, n_visits bigint, parcel binary, steps binary"
_HOP_OUTPUT_ARROW_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "n_visits": pa.int64(),
        "parcel": pa.binary(),
        "steps": pa.binary(),
    }
)


class OutEdges:
    """Concatenated adjacency lists of the nodes in a shard."""

    def __init__(self, chunks: list[pa.Table]):
        self.rows = pa.concat_tables(chunks).combine_chunks().to_batches()[0]
        self.node_ids, first_rows = np.unique(
            self.rows["node_id"].to_numpy(), return_index=True
        )
        self.names = self.rows["node"].take(first_rows)
        self.starts = np.append(0, self.rows["weight"].to_numpy().cumsum())
        self.list_starts = self.starts[np.append(first_rows, len(self.rows))]


class HopExecutor(NamedTuple):
    """Moves walkers one hop and routes them to their next address.

    An address identifies a shard and a batch of `trees_at_once` trees, whose walkers are merged together.

    Arrivals may carry a `mark`, a 64-bit integer that is summed when they merge. With `marked_only`, all walkers
    move, but only steps of walkers with a non-zero mark are recorded.
    """

    n_nodes: int
    n_shards: int
    trees_at_once: int
    seed: int
    marked_only: bool = False

    def to_vias(
        self, batches: Iterable[pa.RecordBatch], depth: int
    ) -> Iterator[pa.RecordBatch]:
        """Load a node shard from the leading chunks, merge the arrivals, and route each walker to its via's shard.

        Messages with the same address must be contiguous. An arrival with a null history terminates its walker.
        """
        chunks, messages = read_leading_tables(batches, "entries")
        if not chunks:
            return
        out_edges = OutEdges(chunks)
        chunks.clear()
        for _, group in groupby(parcels.deserialize_messages(messages), itemgetter(0)):
            for address, rows in self.leave(
                merge_arrivals(pa.concat_batches([rows for _, rows in group])),
                out_edges,
                depth,
            ):
                yield parcels.parcel(address, rows)

    def leave(
        self, walkers: pa.RecordBatch, out_edges: OutEdges, depth: int
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Sample a via for each merged walker and partition by address. A non-null `exit` overrides the first draw."""
        node_idx = np.searchsorted(out_edges.node_ids, walkers["node_id"].to_numpy())
        names = out_edges.names.take(node_idx)
        via_draw, node_draw = (
            self._draws(walkers["tree"], depth, hop, names)
            for hop in (VIA_HOP, NODE_HOP)
        )
        salt, position = np.divmod(
            via_draw,
            out_edges.list_starts[node_idx + 1] - out_edges.list_starts[node_idx],
        )
        if "exit" in walkers.column_names:
            position = pc.coalesce(walkers["exit"], position).to_numpy()
        edge_idx = (
            np.searchsorted(
                out_edges.starts, out_edges.list_starts[node_idx] + position, "right"
            )
            - 1
        )
        shard = (
            out_edges.rows["via_shard"].to_numpy()[edge_idx]
            + salt % out_edges.rows["n_lanes"].to_numpy()[edge_idx]
        )
        if self.marked_only:
            names = out_edges.names.take(
                pa.array(node_idx, mask=walkers["mark"].to_numpy() == 0)
            )
        columns = {
            "child": names,
            "via_id": out_edges.rows["via_id"].take(edge_idx),
            "draw": node_draw,
        }
        outgoing = pa.record_batch(
            {"tree": walkers["tree"], **_get_state_columns(walkers), **columns}
        )
        return parcels.split(outgoing, self._address(walkers["tree"], shard))

    def to_nodes(
        self, batches: Iterable[pa.RecordBatch], depth: int
    ) -> Iterator[pa.RecordBatch]:
        """Load a via shard from the leading chunks and move each walker that follows to its next node.

        From depth 2 on, visits in a walker's history are excluded from sampling.
        """
        chunks, messages = read_leading_tables(batches, "entries")
        if not chunks:
            return
        entries = pa.concat_tables(chunks)
        shard = AdjacencyShard(entries, self.n_nodes)
        vias = entries["via"].combine_chunks()
        del chunks, entries
        for walkers in parcels.coalesce_batches(parcels.contents(messages)):
            tree = walkers["tree"]
            history = walkers["history"]
            visited = (history if depth > 1 else history[:0]).cast(pa.list_(pa.int64()))
            run_idx, is_stuck = shard.aim(
                walkers["via_id"].to_numpy(), walkers["draw"].to_numpy(), visited
            )
            node_id = pa.array(
                shard.keys[run_idx] % self.n_nodes, history.type.value_type
            )
            arrivals = pa.record_batch(
                {"tree": tree, "node_id": node_id, **_get_state_columns(walkers)}
            )
            yield self.landings(arrivals.filter(~is_stuck))
            recorded = pc.indices_nonzero(walkers["child"].is_valid()).to_numpy()
            steps = (
                walkers.select(["tree", "child"])
                .take(recorded)
                .append_column("via", vias.take(run_idx[recorded]))
            )
            yield pack_steps(
                steps.append_column(
                    "parent",
                    shard.names.take(
                        pa.array(run_idx[recorded], mask=is_stuck[recorded])
                    ),
                )
            )

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialize rows with `tree` and `node_id` columns, such as arrivals, into messages for their nodes' shards."""
        id_type = pa.int32() if self.n_nodes < 1 << 31 else pa.int64()
        column_types = {
            "tree": pa.int32(),
            "node_id": id_type,
            "history": pa.list_(id_type),
        }
        for rows in parcels.coalesce_batches(batches):
            schema = pa.schema(
                {
                    field.name: column_types.get(field.name, field.type)
                    for field in rows.schema
                }
            )
            yield self.landings(rows.cast(schema))

    def pack_levels(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Apply `pack` to the rows of each depth separately and append a `depth` column to the output."""
        for rows in parcels.coalesce_batches(batches):
            for depth, depth_rows in parcels.split(
                rows.drop_columns("depth"), rows["depth"].to_numpy()
            ):
                for messages in self.pack([depth_rows]):
                    yield messages.append_column(
                        "depth", pa.array([depth] * len(messages), pa.int32())
                    )

    def start(
        self, batches: Iterable[pa.RecordBatch], trees: Sequence[int]
    ) -> Iterator[pa.RecordBatch]:
        """Create and serialize a walker with an empty history for each `(node_id, mark)` row in each tree."""
        for nodes in parcels.coalesce_batches(batches):
            history = pa.ListArray.from_arrays(
                np.zeros(len(nodes) + 1, np.int32), np.zeros(0, np.int64)
            )
            columns = {
                "node_id": nodes["node_id"],
                "history": history,
                "mark": nodes["mark"],
            }
            yield from self.pack(
                pa.record_batch({"tree": np.full(len(nodes), tree), **columns})
                for tree in trees
            )

    def landings(self, arrivals: pa.RecordBatch) -> pa.RecordBatch:
        addresses = self._address(arrivals["tree"], arrivals["node_id"].to_numpy())
        messages = [
            {
                "address": address,
                "n_visits": _count_visits(rows),
                "parcel": serialize_batch(rows),
            }
            for address, rows in parcels.split(arrivals, addresses)
        ]
        return to_hop_output(messages)

    def _address(self, tree: pa.Array, shard: np.ndarray) -> np.ndarray:
        return (
            tree.to_numpy().astype(np.int64) // self.trees_at_once * self.n_shards
            + shard % self.n_shards
        )

    def _draws(
        self, tree: pa.Array, depth: int, hop: str, names: pa.Array
    ) -> np.ndarray:
        """Compute the pseudorandom draws that correspond to `draws.key_digest_sql`."""
        keys = pc.binary_join_element_wise(
            str(self.seed), tree.cast(pa.string()), f"{depth}|{hop}", names, "|"
        )
        return draw_numbers(keys)


def to_hop_output(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, _HOP_OUTPUT_ARROW_SCHEMA)


def pack_steps(steps: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize `(tree, child, via, parent)` steps into a single hop output row."""
    return to_hop_output([{"steps": serialize_batch(steps)}])


def unpack_arrivals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"tree": pa.int32(), "node_id": pa.int64(), "history": pa.list_(pa.int64())}
    )
    return (
        rows.select(schema.names).cast(schema) for rows in parcels.contents(batches)
    )


def merge_arrivals(arrivals: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per non-terminated walker, concatenating its histories and appending the current node."""
    tree = arrivals["tree"].to_numpy()
    node_id = arrivals["node_id"].to_numpy()
    arrivals = arrivals.take(
        np.argsort(node_id * (np.ptp(tree.astype(np.int64)) + 1) + tree)
    )
    tree = arrivals["tree"].to_numpy()
    node_id = arrivals["node_id"].to_numpy()
    history = arrivals["history"]
    walker_starts = np.flatnonzero(
        np.append(True, (tree[1:] != tree[:-1]) | (node_id[1:] != node_id[:-1]))
    )
    n_visits = np.add.reduceat(
        history.value_lengths().fill_null(0).to_numpy(), walker_starts
    )
    visits = np.insert(
        history.flatten().to_numpy(), n_visits.cumsum(), node_id[walker_starts]
    )
    merged_history = pa.ListArray.from_arrays(
        np.append(0, (n_visits + 1).cumsum()).astype(np.int32), visits
    )
    walkers = pa.record_batch(
        {
            "tree": tree[walker_starts],
            "node_id": node_id[walker_starts],
            "history": merged_history,
        }
    )
    if "mark" in arrivals.column_names:
        walkers = walkers.append_column(
            "mark",
            pa.array(np.add.reduceat(arrivals["mark"].to_numpy(), walker_starts)),
        )
    if not history.null_count:
        return walkers
    return walkers.filter(
        np.logical_and.reduceat(
            history.is_valid().to_numpy(zero_copy_only=False), walker_starts
        )
    )


def _get_state_columns(walkers: pa.RecordBatch) -> dict[str, pa.Array]:
    return {
        name: walkers[name]
        for name in ("history", "mark")
        if name in walkers.column_names
    }


def _count_visits(rows: pa.RecordBatch) -> int:
    return len(rows["history"].flatten()) if "history" in rows.column_names else 0
