"""Compressed bitmaps of node ids, used for walker visit histories and via membership.

Ids are grouped into blocks of 32. Each block has a *key* that identifies it and a *mask* of the ids present.
Empty blocks are not stored.

- A *history* is an array of 64-bit words. A non-negative word is a single id; a negative word packs a key
  and a mask. An id appears in one word per visit, so histories merge by concatenation, and an array
  of plain ids is a valid history. Each visit takes between two bits and eight bytes.
- The *members* of a via are hash-partitioned into pages by block key. A page has the arrays `keys` (ascending),
  `masks`, `starts` and `bounds`. Ids follow the order of the via's adjacency list, so a member's position is its
  block's start plus the number of lower set bits. Only blocks with duplicate edges store positions, in `bounds`.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from kinwalk.functions.shipping import register_module_by_value

register_module_by_value(__name__)

BLOCK = 32
_KEYS = (1 << 31) - 1
_MASKS = (1 << 32) - 1
_PACKED = -(1 << 63)
# Knuth's multiplicative hash.
_SCATTER = 2654435761
_WORDS_AT_ONCE = 100_000


def word_key_sql(word: str) -> str:
    return f"if({word} >= 0, shiftright({word}, 5), shiftright({word}, 32) & {_KEYS})"


def word_mask_sql(word: str) -> str:
    return f"if({word} >= 0, shiftleft(1L, int({word} & 31)), {word} & {_MASKS})"


def page_id_sql(key: str, n_pages: str) -> str:
    return f"pmod(shiftright(({key} & {_KEYS}) * {_SCATTER}, 16), {n_pages})"


def n_visits(history: str) -> str:
    return (
        f"aggregate({history}, 0L, (n, word) -> n + bit_count({word_mask_sql('word')}))"
    )


def visits(history: str) -> str:
    """Return SQL that decodes a history into plain ids, one per visit."""
    ids_sql = f"transform({_set_bits_sql('word', '-1L')}, bit -> {word_key_sql('word')} * {BLOCK} + bit)"
    return f"flatten(transform({history}, word -> {ids_sql}))"


def search_strides_sql(keys: str) -> str:
    """Return SQL for the step sizes of a binary search over `keys`, stored on each page as `strides`."""
    return f"transform(sequence(int(log2(size({keys}))), 0, -1), power -> shiftleft(1, power))"


def visited_runs_sql(history: str) -> str:
    """Return SQL, evaluated on a member page, for the position range `(start, length)` of each visit to a member."""
    key_sql = word_key_sql("word")
    rank_sql = "bit_count(masks[at] & (shiftleft(1L, bit) - 1))"
    run_sql = f"""named_struct(
        'start', coalesce(bounds[at][{rank_sql}], starts[at] + {rank_sql}),
        'length', coalesce(bounds[at][{rank_sql} + 1] - bounds[at][{rank_sql}], 1L))"""
    return f"""flatten(transform({history}, word -> aggregate(
        strides, 0, (at, stride) -> if(get(keys, at + stride) <= {key_sql}, at + stride, at),
        at -> if(keys[at] = {key_sql}, transform({_set_bits_sql("word", "masks[at]")}, bit -> {run_sql}), array()))))"""


def _set_bits_sql(word: str, mask: str) -> str:
    candidate_bits_sql = f"if({word} >= 0, array(int({word} & 31)), sequence(0, 31))"
    return f"filter({candidate_bits_sql}, bit -> bit_get({word_mask_sql(word)} & {mask}, bit) = 1)"


def probes(history: str, own_id: str, n_pages: str) -> Column:
    """Compress a history and split it into an array of `(page, words)` for a via with `n_pages` pages.

    The first entry targets the page of `own_id` and holds the full history. Other pages get only their own words.
    """
    return arrow_udf(
        split_histories, "array<struct<page: bigint, words: array<bigint>>>"
    )(history, own_id, n_pages)


def split_histories(
    histories: pa.Array, own_ids: pa.Array, n_pages: pa.Array
) -> pa.Array:
    """Evaluate `probes` on an executor, in chunks with a bounded number of words."""
    chunk_bounds = _find_run_bounds(histories.offsets.to_numpy()[:-1] // _WORDS_AT_ONCE)
    own_ids, n_pages = own_ids.to_numpy(), n_pages.to_numpy()
    return pa.concat_arrays(
        [
            _split_histories_by_page(histories[a:b], own_ids[a:b], n_pages[a:b])
            for a, b in pairwise(chunk_bounds)
        ]
    )


def unpack_visits(
    row_ids: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode words into the row id and node id of each visit, in no particular order."""
    packed_idx = np.flatnonzero(words < 0)
    if not len(packed_idx):
        return row_ids, words
    bits = np.unpackbits(words[packed_idx].astype("<u4").view("u1"), bitorder="little")
    word_idx, bit = np.divmod(np.flatnonzero(bits), BLOCK)
    ids = np.concatenate(
        [words[words >= 0], (words[packed_idx[word_idx]] >> 32 & _KEYS) * BLOCK + bit]
    )
    return np.concatenate([row_ids[words >= 0], row_ids[packed_idx[word_idx]]]), ids


def compress(
    row_ids: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repack visits into the fewest words and return `(row_ids, keys, words)`, sorted by row id and key."""
    row_ids, ids = unpack_visits(row_ids, words)
    order = np.lexsort((ids, row_ids))
    row_ids, ids = row_ids[order], ids[order]

    # The n-th visit to an id goes into the n-th word of its block. Ids whose key exceeds 31 bits stay unpacked.
    keys = ids // BLOCK
    positions = np.arange(len(ids))
    run_bounds = _find_run_bounds(row_ids, ids)
    word_idx = np.where(
        keys > _KEYS,
        positions,
        positions - np.repeat(run_bounds[:-1], np.diff(run_bounds)),
    )
    order = np.lexsort((word_idx, keys, row_ids))
    ids = ids[order]
    bounds = _find_run_bounds(row_ids, keys, word_idx[order])
    starts = bounds[:-1]
    packed_words = (
        _PACKED | keys[starts] << 32 | np.bitwise_or.reduceat(1 << ids % BLOCK, starts)
    )
    return (
        row_ids[starts],
        keys[starts],
        np.where(np.diff(bounds) > 1, packed_words, ids[starts]),
    )


def _split_histories_by_page(
    histories: pa.Array, own_ids: np.ndarray, n_pages: np.ndarray
) -> pa.Array:
    rows = np.arange(len(histories))
    row_ids, keys, words = compress(
        np.repeat(rows, np.diff(histories.offsets)), histories.flatten().to_numpy()
    )
    own_pages = _compute_page_ids(own_ids // BLOCK, n_pages)
    pages = _compute_page_ids(keys, n_pages[row_ids])
    full_histories = _to_list_array(
        np.searchsorted(row_ids, np.arange(len(rows) + 1)), words
    )

    off_page_idx = np.flatnonzero(pages != own_pages[row_ids])
    off_page_idx = off_page_idx[
        np.lexsort((pages[off_page_idx], row_ids[off_page_idx]))
    ]
    bounds = _find_run_bounds(row_ids[off_page_idx], pages[off_page_idx])
    first_idx = off_page_idx[bounds[:-1]]
    fields = [
        np.concatenate([own_pages, pages[first_idx]]),
        pa.concat_arrays([full_histories, _to_list_array(bounds, words[off_page_idx])]),
    ]
    probe_row_ids = np.concatenate([rows, row_ids[first_idx]])
    order = np.argsort(probe_row_ids, kind="stable")
    sorted_probes = pa.StructArray.from_arrays(fields, ["page", "words"]).take(order)
    return _to_list_array(
        np.searchsorted(probe_row_ids[order], np.arange(len(rows) + 1)), sorted_probes
    )


def _compute_page_ids(keys: np.ndarray, n_pages: np.ndarray) -> np.ndarray:
    return ((keys & _KEYS) * _SCATTER >> 16) % n_pages


def _find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.concatenate([[True], changes, [len(columns[0]) > 0]]))


def _to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
