"""Vectorized computation of the random draws defined by `draws.key_digest_sql`.

The overhead of a `hashlib` call is several times the cost of hashing a short key. Keys that fit in a single MD5
block (RFC 1321) are therefore hashed in batches, as arrays of 32-bit words.
"""

from __future__ import annotations

import math
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinwalk.functions.shipping import register_module_by_value

register_module_by_value(__name__)

_BLOCK_BYTES, _LONGEST_KEY = 64, 55
# Sized so that the words of one batch fit in the CPU cache.
_KEYS_AT_ONCE = 16_384
_INITIAL = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
_SINES = [int(abs(math.sin(step + 1)) * 2**32) for step in range(64)]
# Per round: mixing function, first message word index, index stride and rotation amounts.
_ROUNDS = (
    (lambda b, c, d: d ^ b & (c ^ d), 0, 1, (7, 12, 17, 22)),
    (lambda b, c, d: c ^ d & (b ^ c), 1, 5, (5, 9, 14, 20)),
    (lambda b, c, d: b ^ c ^ d, 5, 3, (4, 11, 16, 23)),
    (lambda b, c, d: c ^ (b | ~d), 0, 7, (6, 10, 15, 21)),
)


def draw_numbers(keys: pa.StringArray) -> np.ndarray:
    """Return the first 15 hex digits of each key's MD5 digest as an integer."""
    keys, prefixes = keys.cast(pa.binary()), np.empty(len(keys), np.uint64)
    is_short = pc.binary_length(keys).to_numpy() <= _LONGEST_KEY
    short_idx = np.flatnonzero(is_short)
    for start in range(0, len(short_idx), _KEYS_AT_ONCE):
        batch_idx = short_idx[start : start + _KEYS_AT_ONCE]
        prefixes[batch_idx] = _digest_prefixes(keys.take(batch_idx))
    prefixes[~is_short] = [
        int.from_bytes(md5(key).digest()[:8])
        for key in keys.filter(~is_short).to_pylist()
    ]
    return (prefixes >> 4).astype(np.int64)


def _digest_prefixes(keys: pa.BinaryArray) -> np.ndarray:
    """Return the first eight bytes of each key's MD5 digest. Each key must fit in a single block."""
    terminated_keys = pc.binary_join_element_wise(keys, b"\x80", b"").view(pa.string())
    blocks = pc.ascii_rpad(terminated_keys, _BLOCK_BYTES, "\0").buffers()[2]
    words = np.frombuffer(blocks, "<u4", 16 * len(keys)).reshape(-1, 16).T.copy()
    words[14] = 8 * pc.binary_length(keys).to_numpy()
    a, b, c, d = (np.full(len(keys), word, np.uint32) for word in _INITIAL)
    for step, sine in enumerate(_SINES):
        mix, start, stride, rotations = _ROUNDS[step // 16]
        a += mix(b, c, d)
        a += words[(start + stride * step) % 16]
        a += sine
        high_bits = a >> (32 - rotations[step % 4])
        a <<= rotations[step % 4]
        a |= high_bits
        a += b
        a, b, c, d = d, a, b, c
    return (
        np.column_stack([a + _INITIAL[0], b + _INITIAL[1]])
        .astype("<u4")
        .view(">u8")
        .ravel()
    )
