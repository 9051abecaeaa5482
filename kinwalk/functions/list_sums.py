"""Executor-side aggregation and ranking of the partners of multiple leaves (see `operators.serving`).

Leaves have integer ids in name order. Each leaf's list is replicated to many owners, so it is compressed once up front.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from kinwalk.functions.group_sums import sum_by_key, spans, rebatch_by_group
from kinwalk.functions.shipping import register_module_by_value

register_module_by_value(__name__)

PACKED_LISTS_SCHEMA = "number bigint, n_met int, met binary, best binary"


def pack_lists(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Compress ranked `(number, partners, weights)` rows into each leaf's full list (`met`) and top `k` (`best`)."""
    codec = pa.Codec("zstd")

    def compress_list(partners: np.ndarray, weights: np.ndarray) -> bytes:
        # Byte-shuffle the ids to group their similar high bytes. Adjacent weights are already similar.
        byte_planes = partners.view(np.uint8).reshape(-1, 8).T
        return codec.compress(byte_planes.tobytes() + weights.tobytes(), asbytes=True)

    for batch in filter(len, batches):
        lengths = batch["partners"].value_lengths()
        partners, weights = (
            batch[name].flatten().to_numpy() for name in ("partners", "weights")
        )
        slices = [
            slice(*bounds) for bounds in pairwise([0, *lengths.to_numpy().cumsum()])
        ]
        full, top_k = (
            [compress_list(partners[span][:n], weights[span][:n]) for span in slices]
            for n in (None, k)
        )
        yield pa.record_batch(
            {"number": batch["number"], "n_met": lengths, "met": full, "best": top_k}
        )


def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode `(owner, n_met, met)` rows into one `(owner, dst, weight)` row per list entry."""
    for batch in batches:
        for start, end in spans(batch["n_met"].to_numpy()):
            rows = batch[start:end]
            owners = rows["owner"].take(
                np.arange(len(rows)).repeat(rows["n_met"].to_numpy())
            )
            yield pa.record_batch(
                [owners, *_unpack_lists(rows)], ["owner", "dst", "weight"]
            )


def best_of_lists(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate `(owner, number, n_met, met)` rows into each owner's top `k` `(owner, dst, weight, rank)` rows.

    Weights are summed per partner, and an owner's own leaves are excluded. Each owner's rows must be contiguous,
    and every list must be non-empty.
    """
    for rows, owners in rebatch_by_group(batches, "owner"):
        bounds = np.searchsorted(owners, np.arange(owners[-1] + 2))
        for first, last in spans(
            np.add.reduceat(rows["n_met"].to_numpy(), bounds[:-1])
        ):
            start, end = bounds[first], bounds[last]
            yield _select_top_k(rows[start:end], owners[start:end], k)


def _unpack_lists(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decompress the lists and return their concatenated partners and weights."""
    codec = pa.Codec("zstd")
    byte_planes = []
    weights = []
    for n, compressed in zip(rows["n_met"].to_pylist(), rows["met"].to_pylist()):
        decompressed = np.frombuffer(
            codec.decompress(compressed, 16 * n, asbytes=True), np.uint8
        )
        byte_planes.append(decompressed[: 8 * n].reshape(8, n))
        weights.append(decompressed[8 * n :])
    return np.hstack(byte_planes).T.copy().ravel().view(np.int64), np.concatenate(
        weights
    ).view(np.int64)


def _select_top_k(rows: pa.RecordBatch, owners: np.ndarray, k: int) -> pa.RecordBatch:
    partners, weights = _unpack_lists(rows)
    leaves = np.append(rows["number"].to_numpy(), partners)
    stride = leaves.max() + 1
    keys = np.append(owners, owners.repeat(rows["n_met"].to_numpy())) * stride + leaves
    pairs, weights = sum_by_key(keys, np.append(np.zeros_like(owners), weights))
    weights[np.searchsorted(pairs, keys[: len(rows)])] = -1
    bounds = np.searchsorted(pairs, np.arange(owners[0], owners[-1] + 2) * stride)
    # Pairs are already in name order, so a stable sort by weight breaks ties by name.
    top_k = [
        start + np.argsort(-weights[start:end], kind="stable")[:k]
        for start, end in pairwise(bounds.tolist())
    ]
    selected = np.concatenate(top_k)
    selected = selected[weights[selected] >= 0]
    owner, dst = np.divmod(pairs[selected], stride)
    ranks = (np.arange(len(owner)) - np.searchsorted(owner, owner) + 1).astype(np.int32)
    owner_names = rows["owner"].take(np.searchsorted(owners, owner))
    return pa.record_batch(
        {"owner": owner_names, "dst": dst, "weight": weights[selected], "rank": ranks}
    )
