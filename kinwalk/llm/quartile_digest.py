"""Locality-sensitive text digest built from quartiles of hashed byte triplet counts (based on Oliver et al., 2013).

For each position of a five-byte sliding window, the six triplets containing the last byte are hashed into
buckets and counted. The digest body encodes the quartile of each bucket's count in two bits. The header
contains a checksum, the log-scaled length, and the quartile ratios Q1/Q3 and Q2/Q3. A small edit moves
few counts across a quartile boundary, so similar texts have similar digests.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinwalk.llm import batches

N_BUCKETS = 256
HEADER_BYTES = 4
DIGEST_BYTES = HEADER_BYTES + N_BUCKETS // 4
# Hash in chunks that fit in the CPU cache, regardless of text length.
BYTES_AT_ONCE = 1 << 16

# Number of lookback bytes in the window. Each text is left-padded with 0xFF, which never occurs in UTF-8.
_BEHIND = 4
_BIT_PLACES = np.array([6, 4, 2, 0], np.uint8)
# Per-bucket penalty, indexed by the bucket's quartile in each digest. Doubled for opposite extremes.
_BUCKET_POINTS = np.array(
    [[0, 1, 2, 6], [1, 0, 1, 2], [2, 1, 0, 1], [6, 2, 1, 0]], np.uint8
)
# A length or ratio difference of 1 may be due to rounding, so its penalty is 1. Each further unit adds this penalty.
_STEP_POINTS = 8


def triplet_counts(texts: pa.Array) -> np.ndarray:
    """Return a row of `N_BUCKETS` triplet counts per text. Each byte contributes six triplets."""
    padding, separator = (
        pa.scalar(value, pa.large_binary()) for value in (b"\xff" * _BEHIND, b"")
    )
    data, offsets = batches.flatten_text_bytes(
        pc.binary_join_element_wise(padding, texts.cast(pa.large_binary()), separator)
    )
    counts = np.zeros((len(texts), N_BUCKETS), np.int64)
    for start in range(_BEHIND, len(data), BYTES_AT_ONCE):
        end = min(start + BYTES_AT_ONCE, len(data))
        first, last = np.searchsorted(offsets, [start, end - 1], "right") - 1
        counts[first : last + 1] += _count_chunk_triplets(
            data[start - _BEHIND : end], offsets[first : last + 2] - start
        )
    return counts


def digests(texts: pa.Array) -> np.ndarray:
    """Return `DIGEST_BYTES` bytes per text: checksum, length, two quartile ratios and body. Empty texts yield zeros."""
    counts = triplet_counts(texts)
    quartiles = np.sort(counts, axis=1)[:, N_BUCKETS // 4 - 1 : -1 : N_BUCKETS // 4]
    levels = sum(
        (counts > quartile[:, None]).view(np.uint8) for quartile in quartiles.T
    )
    body = np.bitwise_or.reduce(
        levels.reshape(len(texts), N_BUCKETS // 4, 4) << _BIT_PLACES, axis=2
    )
    checksum = counts @ np.arange(1, N_BUCKETS + 1) % 251
    log_length = 4 * np.log2(pc.binary_length(texts).to_numpy() + 1.0)
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    return np.hstack(
        [np.column_stack([checksum, log_length, ratios]).astype(np.uint8), body]
    )


def digest_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the distance for each pair of digests, from 0 (identical) to 1 (no more similar than chance).

    Penalties for header and body differences are summed, normalized by the expected body penalty if the
    buckets were randomly permuted, and capped at 1. Normalizing keeps the scale consistent for short texts,
    whose buckets are mostly empty.
    """
    header_diffs = np.abs(
        left[:, 1:HEADER_BYTES].astype(np.int64) - right[:, 1:HEADER_BYTES]
    )
    penalty = (left[:, 0] != right[:, 0]) + np.maximum(
        header_diffs, _STEP_POINTS * (header_diffs - 1) + 1
    ).sum(axis=1)
    left_levels = _unpack_levels(left)
    right_levels = _unpack_levels(right)
    penalty += _BUCKET_POINTS.ravel()[left_levels * 4 + right_levels].sum(
        axis=1, dtype=np.int64
    )
    expected = (
        np.einsum(
            "na,ab,nb->n",
            _count_levels(left_levels),
            _BUCKET_POINTS,
            _count_levels(right_levels),
        )
        / N_BUCKETS
    )
    return np.minimum(penalty / np.maximum(expected, 1), 1)


def _count_chunk_triplets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the triplets that end within a chunk. `data` includes the `_BEHIND` bytes preceding the chunk.

    `offsets` delimits the padded texts that overlap the chunk, relative to the start of the chunk.
    """
    n_texts = len(offsets) - 1
    n_bytes = len(data) - _BEHIND
    # Padding is counted in an extra last row, which is dropped from the result.
    rows = np.column_stack([np.full(n_texts, n_texts), np.arange(n_texts)]).ravel()
    bounds = np.column_stack([offsets, offsets + _BEHIND]).ravel()[:-1]
    row_starts = np.repeat(rows * N_BUCKETS, np.diff(bounds.clip(0, n_bytes)))

    data_u32 = data.astype(np.uint32)
    lagged = [data_u32[_BEHIND - lag :][:n_bytes] for lag in range(_BEHIND + 1)]
    counts = np.zeros((n_texts + 1) * N_BUCKETS, np.int64)
    for salt, (near, far) in enumerate(combinations(lagged[1:], 2), 1):
        counts += np.bincount(
            row_starts
            + _hash_to_bucket(far << 16 | near << 8 | lagged[0] | salt << 24),
            None,
            len(counts),
        )
    return counts.reshape(-1, N_BUCKETS)[:-1]


def _hash_to_bucket(keys: np.ndarray) -> np.ndarray:
    """Mix 32-bit keys in place using the MurmurHash3 finalizer's multipliers and return the top byte."""
    keys *= np.uint32(0x85EBCA6B)
    keys ^= keys >> 13
    keys *= np.uint32(0xC2B2AE35)
    return keys >> 24


def _unpack_levels(digest: np.ndarray) -> np.ndarray:
    return (digest[:, HEADER_BYTES:, None] >> _BIT_PLACES & 3).reshape(
        len(digest), N_BUCKETS
    )


def _count_levels(levels: np.ndarray) -> np.ndarray:
    return np.column_stack([(levels == level).sum(axis=1) for level in range(4)])
