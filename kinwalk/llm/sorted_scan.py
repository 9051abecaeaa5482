"""Find strings at edit distance 1 by dynamic programming over sorted lists.

A query computes one row of the edit distance matrix per character of a candidate string. Rows for the prefix
shared with the previous candidate are reused, so only the remaining *suffix* characters cost a row. Once every
cell in a row exceeds 1, all candidates with that prefix are pruned. Only a band of three cells around the
diagonal is needed, each capped at 2, so a row fits in a byte and the next row comes from a transition table.

The scan is vectorised across queries, each with its own cursor into its own list.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinwalk.llm import batches

_DISTANCE_CAP = 2
# Row d holds the distances from a candidate's first d characters to the query prefixes of length d - 1, d and d + 1.
_DP_ROWS = list(product(range(_DISTANCE_CAP + 1), repeat=3))
_INITIAL_ROW = _DP_ROWS.index((_DISTANCE_CAP, 0, 1))
# Padding before and after each query, since the band can extend past either end. Padding never matches.
_LEAD, _TRAIL = 2, 3


def _next_row(prev_row: tuple[int, ...], matches: tuple[bool, ...]) -> int:
    cells = [_DISTANCE_CAP]
    for diagonal, vertical, match in zip(
        prev_row, (*prev_row[1:], _DISTANCE_CAP), matches
    ):
        cells.append(
            min(diagonal + (not match), vertical + 1, cells[-1] + 1, _DISTANCE_CAP)
        )
    return _DP_ROWS.index(tuple(cells[1:]))


_DP_CELLS = np.array(_DP_ROWS)
_WITHIN_MAX_DISTANCE = _DP_CELLS.min(axis=1) < _DISTANCE_CAP
_ROW_TRANSITIONS = np.array(
    [
        _next_row(row, matches)
        for row in _DP_ROWS
        for matches in product((False, True), repeat=3)
    ],
    np.uint8,
)


class Matches(NamedTuple):
    """Query and match indices, whether each match just appends a character, and the number of DP rows computed."""

    query: np.ndarray
    match: np.ndarray
    appended: np.ndarray
    n_rows_filled: int


class SortedLists:
    """Concatenated lists, each holding distinct, non-empty strings in code-point order.

    `list_offsets` holds the start index of each list, followed by the total number of strings.
    """

    def __init__(self, strings: pa.Array, list_offsets: np.ndarray):
        self._letters = np.frombuffer(
            batches.flatten_text_bytes(strings)[0]
            .tobytes()
            .decode()
            .encode("utf-32-le"),
            "<i4",
        )
        self._lengths = pc.utf8_length(strings).to_numpy().astype(np.int64)
        self._starts = batches.lengths_to_offsets(self._lengths)[:-1]
        self._list_of = batches.offsets_to_run_ids(list_offsets)

        prefix_lengths = self._shared_prefixes(list_offsets)
        self._owner, positions = batches.expand_ranges(
            prefix_lengths, self._lengths - prefix_lengths
        )
        self._new_letter = self._letters[self._starts[self._owner] + positions]
        self._depth = positions + 1
        self._is_last = self._depth == self._lengths[self._owner]
        self._skip = _find_prefix_range_ends(self._depth)
        self._list_bounds = batches.lengths_to_offsets(self._lengths - prefix_lengths)[
            list_offsets
        ]

    def one_edit_from(self, queries: np.ndarray) -> Matches:
        """For each string index in `queries`, find the strings in its list one substitution or insertion away."""
        slot_offsets = batches.lengths_to_offsets(
            self._lengths[queries] + _LEAD + _TRAIL
        )
        query_idx, positions = batches.expand_ranges(
            np.zeros_like(queries), self._lengths[queries]
        )
        query_chars = np.full(slot_offsets[-1], -1, np.int32)
        query_chars[slot_offsets[query_idx] + _LEAD + positions] = self._letters[
            self._starts[queries[query_idx]] + positions
        ]
        # Each query's slot caches one DP row per depth, valid until a different prefix overwrites it.
        rows = np.full(slot_offsets[-1], _INITIAL_ROW, np.uint8)

        slot = slot_offsets[:-1]
        list_ids = self._list_of[queries]
        cursor = self._list_bounds[list_ids]
        stop = self._list_bounds[list_ids + 1]
        candidates = [np.empty((4, 0), np.int64)]
        n_rows_filled = 0
        while len(slot):
            row_idx = slot + self._depth[cursor]
            char = self._new_letter[cursor]
            prev_row = rows[row_idx - 1]
            transition_key = prev_row
            for column in range(3):
                transition_key = transition_key << 1 | (
                    query_chars[column:][row_idx] == char
                )
            rows[row_idx] = row = _ROW_TRANSITIONS[transition_key]
            n_rows_filled += len(slot)

            within_max_distance = _WITHIN_MAX_DISTANCE[row]
            if len(
                completed := np.flatnonzero(within_max_distance & self._is_last[cursor])
            ):
                candidates.append(
                    np.stack(
                        [
                            slot[completed],
                            cursor[completed],
                            row[completed],
                            prev_row[completed],
                        ]
                    )
                )
            cursor = np.where(within_max_distance, cursor + 1, self._skip[cursor])
            active = cursor < stop
            if not active.all():
                slot = slot[active]
                cursor = cursor[active]
                stop = stop[active]

        slot, cursor, row, prev_row = np.concatenate(candidates, axis=1)
        query_idx = queries[np.searchsorted(slot_offsets, slot)]
        match_idx = self._owner[cursor]
        length_diff = self._lengths[match_idx] - self._lengths[query_idx]
        is_substitution = (length_diff == 0) & (_DP_CELLS[row, 1] == 1)
        is_insertion = (length_diff == 1) & (_DP_CELLS[row, 0] == 1)
        is_match = is_substitution | is_insertion
        return Matches(
            query_idx[is_match],
            match_idx[is_match],
            (is_insertion & (_DP_CELLS[prev_row, 1] == 0))[is_match],
            n_rows_filled,
        )

    def _shared_prefixes(self, list_offsets: np.ndarray) -> np.ndarray:
        """Return the length of each string's longest common prefix with the previous string in its list."""
        prefix_lengths = np.minimum(self._lengths, np.roll(self._lengths, 1))
        prefix_lengths[list_offsets[:-1]] = 0
        string_idx, positions = batches.expand_ranges(
            np.zeros_like(prefix_lengths), prefix_lengths
        )
        mismatch = (
            self._letters[self._starts[string_idx] + positions]
            != self._letters[self._starts[string_idx - 1] + positions]
        )
        np.minimum.at(prefix_lengths, string_idx[mismatch], positions[mismatch])
        return prefix_lengths


def _find_prefix_range_ends(depth: np.ndarray) -> np.ndarray:
    """For each suffix character, find the end of its prefix range: the next index of equal or smaller depth."""
    depth, range_ends = np.append(depth, 0), np.arange(1, len(depth) + 1)
    pending = np.arange(len(range_ends))
    while len(pending := pending[depth[range_ends[pending]] > depth[pending]]):
        range_ends[pending] = range_ends[range_ends[pending]]
    return range_ends
