"""Executor-side kernels for distributed sparse-dense matrix multiplication.

Both matrices are tables of `(i, j, cells)` rows. The dense matrix is partitioned into square *blocks*. The sparse
matrix is partitioned into *strips*, one block wide and several high, to limit replication of the dense blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kinwalk.functions.shipping import register_module_by_value

register_module_by_value(__name__)

BLOCK_SCHEMA = "i int, j int, cells binary"
_ENTRY_DTYPE = np.dtype([("row", np.int32), ("col", np.int32), ("value", np.float64)])


class ProductSpec(NamedTuple):
    """Dimensions, in blocks, of the top-left submatrix of a product to compute.

    If `decay` is set, the result is a similarity matrix: scaled by `decay`, unit diagonal, upper triangle only.
    """

    n_down: int
    n_across: int
    decay: float | None = None

    @property
    def is_similarity(self) -> bool:
        return self.decay is not None


class BlockGrid:
    """Layout of n-by-n matrices as blocks of size `side` and strips of `blocks_per_strip` blocks."""

    def __init__(self, n: int, side: int, blocks_per_strip: int):
        self.side = side
        self.n_blocks = self.blocks_for(n)
        self.blocks_per_strip = min(blocks_per_strip, self.n_blocks)
        self.strip_height = side * self.blocks_per_strip

    def blocks_for(self, n_rows: int) -> int:
        return max(math.ceil(n_rows / self.side), 1)

    def identity(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a diagonal block of the identity matrix for each block index in the `id` column."""
        for batch in batches:
            yield from (
                _block_to_batch(i, i, np.eye(self.side))
                for i in batch["id"].to_pylist()
            )

    def pack_strip(self, entries: pa.Table) -> pa.Table:
        """Serialize one strip from its `(i, j, row, col, value)` entries, which use global matrix indices."""
        rows, cols, values = (entries[name].to_numpy() for name in _ENTRY_DTYPE.names)
        cells = np.rec.fromarrays(
            [rows % self.strip_height, cols % self.side, values], dtype=_ENTRY_DTYPE
        )
        return pa.table(
            _block_to_batch(entries["i"][0].as_py(), entries["j"][0].as_py(), cells)
        )

    def sum_products(
        self, operands: Iterator[pa.RecordBatch], product: ProductSpec
    ) -> Iterator[pa.RecordBatch]:
        """Compute blocks of `A * B^T` from `(i, j, turn, flipped, cells)` operands sorted by `(i, j, turn)`.

        `turn` is 2k for A's strip (i, k) and 2k + 1 for B's block (j, k); either may be missing.
        """
        rows = (row for batch in operands for row in zip(*batch.columns))
        for (strip, j), group in groupby(
            rows, key=lambda row: (row[0].as_py(), row[1].as_py())
        ):
            end = j + 1 if product.is_similarity else product.n_down
            block_rows = range(strip * self.blocks_per_strip, end)[
                : self.blocks_per_strip
            ]
            total = np.zeros((len(block_rows) * self.side, self.side))
            for (*_, seq, _, a), (*_, next_seq, transposed, b) in pairwise(group):
                if seq.as_py() // 2 == next_seq.as_py() // 2:
                    nonempty_rows, values = self._strip(a, len(total))
                    total[nonempty_rows] += values @ (
                        self._block(b) if transposed.as_py() else self._block(b).T
                    )
            if product.is_similarity:
                total *= product.decay
            for i, block in zip(block_rows, np.split(total, len(block_rows))):
                if product.is_similarity and i == j:
                    np.fill_diagonal(block, 1.0)
                if block.any():
                    yield _block_to_batch(i, j, block)

    def finish_and_move(
        self,
        operands: Iterator[pa.RecordBatch],
        product: ProductSpec,
        decay: float,
        n_down: int,
    ) -> Iterator[pa.RecordBatch]:
        """Compute the first `n_down` block rows of `A * S`, where S is the similarity matrix derived from `A * B^T`.

        Takes the same operands as `sum_products`. A is one strip high, so a task holds a full block column of S.
        """
        rows = (row for batch in operands for row in zip(*batch.columns))
        for j, group in groupby(rows, key=lambda row: row[1].as_py()):
            strips = {}
            column = np.zeros((product.n_down * self.side, self.side))
            for *_, seq, _, cells in group:
                k, is_block = divmod(seq.as_py(), 2)
                if not is_block:
                    strips[k] = cells
                elif k in strips:
                    nonempty_rows, values = self._strip(strips[k], len(column))
                    column[nonempty_rows] += values @ self._block(cells).T
            column *= decay
            blocks, result = np.split(column, product.n_down), np.zeros(
                (n_down * self.side, self.side)
            )
            np.fill_diagonal(blocks[j], 1.0)
            for k in filter(lambda k: k < len(blocks), strips):
                nonempty_rows, values = self._strip(strips[k], len(result))
                result[nonempty_rows] += values @ blocks[k]
            yield from (
                _block_to_batch(i, j, block)
                for i, block in enumerate(np.split(result, n_down))
                if block.any()
            )

    def read_cells(self, blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield `(row, col, value)` for the Cartesian product of each block's requested `rows` and `cols`."""
        for batch in blocks:
            for cells, rows, cols in zip(batch["cells"], batch["rows"], batch["cols"]):
                row, col = (
                    axis.ravel() for axis in np.meshgrid(rows.as_py(), cols.as_py())
                )
                values = self._block(cells)[row % self.side, col % self.side]
                yield pa.record_batch({"row": row, "col": col, "value": values})

    def _block(self, cells: pa.BinaryScalar) -> np.ndarray:
        return np.frombuffer(cells.as_buffer()).reshape(self.side, self.side)

    def _strip(
        self, cells: pa.BinaryScalar, height: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and dense values of the non-empty rows among a strip's first `height` rows."""
        entries = np.frombuffer(cells.as_buffer(), _ENTRY_DTYPE)
        entries = entries[entries["row"] < height]
        has_entries = np.bincount(entries["row"]) > 0
        values = np.zeros((has_entries.sum(), self.side))
        values[has_entries.cumsum()[entries["row"]] - 1, entries["col"]] = entries[
            "value"
        ]
        return np.flatnonzero(has_entries), values


def _block_to_batch(i: int, j: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"i": np.int32([i]), "j": np.int32([j]), "cells": [cells.tobytes()]}
    )
