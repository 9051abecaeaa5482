"""Executor-side sums over small groups of contiguous rows. A task buffers a few complete groups at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinwalk.functions import parcels
from kinwalk.functions.shipping import register_module_by_value

register_module_by_value(__name__)

TERMS_AT_ONCE = 500_000
_SUMS_AT_ONCE = 2_000_000


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches that keep each run of the non-null `key` column intact, along with each row's run index."""
    remainder = None
    for batch in parcels.coalesce_batches(batches):
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        run_ids = np.append(
            0,
            pc.not_equal(batch[key][1:], batch[key][:-1])
            .to_numpy(zero_copy_only=False)
            .cumsum(),
        )
        if end := int(np.searchsorted(run_ids, run_ids[-1])):
            yield batch[:end], run_ids[:end]
        remainder = batch[end:]
    if remainder is not None:
        yield remainder, np.zeros(len(remainder), np.int64)


def spans(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split consecutive items into index ranges with a total size of about `TERMS_AT_ONCE` each."""
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // TERMS_AT_ONCE, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def sum_by_key(keys: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of `terms` for each. Keys must be non-negative."""
    order = np.argsort(keys)
    keys = keys[order]
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[run_starts], np.add.reduceat(terms[order], run_starts)


def partial_pair_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate `(group, member, as_src, as_dst)` into partial `(src, dst, total)` for `cooccurrence.pair_sums`."""
    for batch, group_ids in rebatch_by_group(batches, "group"):
        members, buffered = (
            batch["member"].dictionary_encode(null_encoding="encode"),
            [],
        )
        for sums in _iter_pair_products(batch, group_ids, members):
            buffered.append(sums)
            if sum(len(pair_keys) for pair_keys, _ in buffered) >= _SUMS_AT_ONCE:
                yield from _decode_pair_sums(buffered, members.dictionary)
                buffered = []
        if buffered:
            yield from _decode_pair_sums(buffered, members.dictionary)


def _iter_pair_products(
    batch: pa.RecordBatch, group_ids: np.ndarray, members: pa.DictionaryArray
) -> Iterator[tuple]:
    n_members = len(members.dictionary)
    keys = group_ids * n_members + members.indices.to_numpy()

    def sum_member_weights(weights: pa.Array) -> tuple[np.ndarray, ...]:
        unique_keys, sums = sum_by_key(
            keys[weights.is_valid().to_numpy(zero_copy_only=False)],
            weights.drop_null().to_numpy(),
        )
        return *np.divmod(unique_keys, n_members), sums

    (src_groups, src, src_weights), (dst_groups, dst, dst_weights) = sum_member_weights(
        batch["as_src"]
    ), sum_member_weights(batch["as_dst"])
    dst_starts = np.searchsorted(dst_groups, src_groups)
    pair_counts = np.searchsorted(dst_groups, src_groups, "right") - dst_starts
    for start, end in spans(pair_counts):
        counts = pair_counts[start:end]
        src_idx = np.arange(start, end).repeat(counts)
        dst_idx = np.arange(len(src_idx)) + (
            dst_starts[start:end] - counts.cumsum() + counts
        ).repeat(counts)
        yield sum_by_key(
            src[src_idx] * n_members + dst[dst_idx],
            src_weights[src_idx] * dst_weights[dst_idx],
        )


def _decode_pair_sums(
    partial_sums: list[tuple], names: pa.Array
) -> Iterator[pa.RecordBatch]:
    pair_keys, totals = sum_by_key(*map(np.concatenate, zip(*partial_sums)))
    for start in range(0, len(pair_keys), TERMS_AT_ONCE):
        chunk = slice(start, start + TERMS_AT_ONCE)
        src, dst = np.divmod(pair_keys[chunk], len(names))
        yield pa.record_batch(
            {"src": names.take(src), "dst": names.take(dst), "total": totals[chunk]}
        )
