"""Batch small rows with the same destination into one Arrow message, shuffled as a single row.

Between two vectorized steps of a job, per-row conversion, sorting and copying cost far more than the steps themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from kinwalk.functions.list_shards import from_bytes, serialize_batch
from kinwalk.functions.shipping import register_module_by_value

register_module_by_value(__name__)

PARCELS = "address bigint, parcel binary"
BYTES_AT_ONCE = 16 << 20


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partition rows by `address` and serialize them into messages."""
    for batch in coalesce_batches(batches):
        for address, partition in split(
            batch.drop_columns("address"), batch["address"].to_numpy()
        ):
            yield parcel(address, partition)


def parcel(address: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "address": np.int64([address]),
            "parcel": pa.array([serialize_batch(batch)], pa.binary()),
        }
    )


def split(
    batch: pa.RecordBatch, addresses: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Partition a batch by address, yielding `(address, rows)` pairs."""
    if not len(batch):
        return
    # Narrow the sort keys: NumPy uses radix sort for integers of up to 16 bits.
    sort_keys = addresses - addresses.min()
    order = np.argsort(
        sort_keys.astype(np.min_scalar_type(sort_keys.max())), kind="stable"
    )
    batch = batch.take(order)
    addresses = addresses[order]
    starts = np.flatnonzero(np.diff(addresses, prepend=addresses[:1] - 1))
    for start, end in pairwise([*starts.tolist(), len(batch)]):
        yield int(addresses[start]), batch.slice(start, end - start)


def deserialize_messages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the address and deserialized rows of each message."""
    for batch in batches:
        yield from zip(batch["address"].to_pylist(), map(from_bytes, batch["parcel"]))


def contents(
    batches: Iterable[pa.RecordBatch], column: str = "parcel"
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from map(from_bytes, batch[column])


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches into batches of about `BYTES_AT_ONCE` bytes."""
    buffered, n_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        n_bytes += batch.get_total_buffer_size()
        if n_bytes >= BYTES_AT_ONCE:
            combined = pa.concat_batches(buffered)
            buffered = []
            n_bytes = 0
            yield combined
    if buffered:
        combined = pa.concat_batches(buffered)
        buffered = []
        yield combined
