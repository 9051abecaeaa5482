"""A byte-level BPE vocabulary. Encoding repeatedly merges the lowest-ranked adjacent pair, leftmost first."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinwalk.llm import batches

_NO_MERGE = np.iinfo(np.int32).max


def read_rank_file(path: str) -> list[bytes | None]:
    """Read a local file of `<base64 token> <rank>` lines into a list indexed by rank, which is also the token id."""
    with open(path, "rb") as lines:
        tokens_by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, lines)
        }
    if not {bytes([byte]) for byte in range(256)} <= set(tokens_by_rank.values()):
        raise ValueError(f"{path} lacks a token for some single byte")
    return [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]


def build_merge_table(tokens: list[bytes | None]) -> np.ndarray:
    """Build a two-row table: sorted `left << 32 | right` keys for all mergeable id pairs, and their merged ids."""
    ranks = {token: rank for rank, token in enumerate(tokens) if token}
    merges = [
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return np.array([*sorted(merges), (1 << 62, _NO_MERGE)]).T.copy()


class Vocabulary:
    def __init__(self, tokens: list[bytes | None], merges: np.ndarray):
        self._tokens = tokens
        self._merges = merges
        self._table = pa.array(tokens, pa.binary())
        self.ranks = dict(zip(tokens, range(len(tokens))))

    def spell(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))

    def spell_many(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes. Faster than `spell` for long inputs; raises `IndexError` on any unknown id."""
        tokens = self._table.take(pa.array(ids, pa.int32()))
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        return tokens.buffers()[2].to_pybytes()

    def merge(self, data: bytes) -> list[int]:
        """Encode bytes as BPE token ids, using a heap of `(rank, start, end)` merge candidates."""
        end_by_start = dict(enumerate(range(1, len(data) + 1)))
        start_by_end = dict(enumerate(range(len(data)), 1))
        pairs = enumerate(data[pos : pos + 2] for pos in range(len(data) - 1))
        heap = sorted(
            (self.ranks[pair], pos, pos + 2)
            for pos, pair in pairs
            if pair in self.ranks
        )
        while heap:
            _, start, end = heapq.heappop(heap)
            if end_by_start.get(middle := end_by_start.get(start)) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                for span in (
                    (start_by_end.get(start), end),
                    (start, end_by_start.get(end)),
                ):
                    if None not in span and (pair := data[slice(*span)]) in self.ranks:
                        heapq.heappush(heap, (self.ranks[pair], *span))
        return [self.ranks[data[start:end]] for start, end in end_by_start.items()]

    def merge_many(self, pieces: pa.Array) -> pa.Array:
        """Encode a batch of short pieces as lists of token ids. A piece in the vocabulary maps directly to its id.

        Pieces of equal length are processed as rows of a matrix, longest first. Each row either applies one merge
        and moves to the matrix for the next shorter length, or is finished because no merge applies.
        """
        exact_ids = (
            pc.index_in(pieces.cast(pa.binary()), self._table).fill_null(-1).to_numpy()
        )
        data, offsets = batches.flatten_text_bytes(pieces)
        lengths = np.where(exact_ids < 0, np.diff(offsets), 0)
        byte_ids = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        byte_pair_ranks = self._merged(byte_ids[:, None], byte_ids)
        max_length = lengths.max(initial=1)

        finished = [(np.flatnonzero(exact_ids >= 0), exact_ids[exact_ids >= 0, None])]
        piece_idx, ids, pair_ranks = (
            np.arange(0),
            np.empty((0, max_length), np.int32),
            np.empty((0, max_length - 1), np.int32),
        )
        for length in range(max_length, 1, -1):
            new_idx = np.flatnonzero(lengths == length)
            raw_bytes = data[offsets[new_idx, None] + np.arange(length)]
            piece_idx, ids = np.concatenate([piece_idx, new_idx]), np.concatenate(
                [ids, byte_ids[raw_bytes]]
            )
            pair_ranks = np.concatenate(
                [pair_ranks, byte_pair_ranks[raw_bytes[:, :-1], raw_bytes[:, 1:]]]
            )
            merge_pos = pair_ranks.argmin(axis=1)
            can_merge = pair_ranks[np.arange(len(merge_pos)), merge_pos] < _NO_MERGE
            finished.append((piece_idx[~can_merge], ids[~can_merge]))
            piece_idx, (ids, pair_ranks) = piece_idx[can_merge], self._merge_at(
                ids[can_merge], pair_ranks[can_merge], merge_pos[can_merge]
            )

        id_lists = [
            batches.to_list_array(np.arange(len(ids) + 1) * ids.shape[1], ids.ravel())
            for _, ids in finished
        ]
        return pa.concat_arrays(id_lists).take(
            np.argsort(np.concatenate([piece_idx for piece_idx, _ in finished]))
        )

    def _merge_at(
        self, ids: np.ndarray, pair_ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at `merge_pos` in each row. `pair_ranks` holds the merged token id of each adjacent pair."""
        n_rows, length = ids.shape
        row = np.arange(n_rows)
        keep_mask = np.ones(ids.shape, bool)
        ids[row, merge_pos], keep_mask[row, merge_pos + 1] = (
            pair_ranks[row, merge_pos],
            False,
        )
        ids = ids[keep_mask].reshape(n_rows, length - 1)
        pair_ranks = pair_ranks[keep_mask[:, 1:]].reshape(n_rows, length - 2)
        for pair_pos in (merge_pos - 1, merge_pos):
            row = np.flatnonzero((pair_pos >= 0) & (pair_pos < length - 2))
            pair_ranks[row, pair_pos[row]] = self._merged(
                ids[row, pair_pos[row]], ids[row, pair_pos[row] + 1]
            )
        return ids, pair_ranks

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._merges[0], keys)
        return np.where(
            self._merges[0][indices] == keys, self._merges[1][indices], _NO_MERGE
        ).astype(np.int32)
