"""Executor-side graph contraction over a size-bounded batch of edges (see `operators.connectivity`)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from kinwalk.functions.shipping import register_module_by_value

register_module_by_value(__name__)

BATCH_BYTES = 32 << 20


def local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find local connected components of `(a, b, a_priority, b_priority)` edges. Yield `(vertex, priority, leader)`.

    The leader is the lowest-priority vertex in its component, considering only edges in the same buffered batch.
    """
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= BATCH_BYTES:
            yield _find_component_leaders(pa.concat_batches(buffered))
            buffered, n_bytes = [], 0
    if buffered:
        yield _find_component_leaders(pa.concat_batches(buffered))


def union_components(leader: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components joined by edges `(a, b)`. `leader` maps each vertex to the smallest in its component."""
    while (is_unmerged := leader[a] != leader[b]).any():
        a = leader[a[is_unmerged]]
        b = leader[b[is_unmerged]]
        np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := leader[leader], leader):
            leader = grandparent
    return leader


def _find_component_leaders(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priorities = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priorities[codes] = np.concatenate([edges["a_priority"], edges["b_priority"]])
    order = np.argsort(priorities)
    a, b = np.argsort(order)[codes].reshape(2, -1)

    leader = union_components(np.arange(len(order)), a, b)
    names = endpoints.dictionary.take(order)
    return pa.record_batch(
        {
            "vertex": names,
            "priority": priorities[order][leader],
            "leader": names.take(leader),
        }
    )
