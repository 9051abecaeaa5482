"""Executor-side scoring of one album-by-tag tile of bounded size (see `models.next_tags`)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from kinwalk.functions.shipping import register_module_by_value
from kinwalk.functions.signature_tiles import CELLS_AT_ONCE, best_cells

register_module_by_value(__name__)

# Sum contributions in fixed point so that equal inputs give equal scores regardless of summation order.
FIXED_POINT_SCALE = 10**9


def best_missing_tags(
    batches: Iterable[pa.RecordBatch], shape: tuple[int, int], n_albums: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield `(album, number, score)` for each album's top `k` columns in a block, excluding its existing tags (`own`).

    The block's `(src, col, value)` rows must arrive first and are kept in memory. The albums are then streamed.
    """
    matrix = np.zeros(shape, np.int64)
    chunk_size = max(CELLS_AT_ONCE // shape[1], 1)
    for batch in batches:
        n_model_rows = batch["own"].null_count
        model = batch[:n_model_rows]
        albums = batch[n_model_rows:]
        if n_model_rows:
            rows = (
                model["src"].to_numpy().repeat(model["col"].value_lengths().to_numpy())
            )
            matrix[rows, model["col"].flatten().to_numpy()] = (
                model["value"].flatten().to_numpy()
            )
        for start in range(0, len(albums), chunk_size):
            yield _top_k_columns(
                albums[start : start + chunk_size], matrix, n_albums, k
            )


def _top_k_columns(
    albums: pa.RecordBatch, matrix: np.ndarray, n_albums: int, k: int
) -> pa.RecordBatch:
    width = matrix.shape[1]
    popularity = np.where(matrix[-1] > 0, matrix[-1] / n_albums, -1)
    offset = albums["block"][0].as_py() * width
    album_tags = albums["own"].flatten().to_numpy()
    lengths = albums["own"].value_lengths().to_numpy()
    sums = np.zeros((len(albums), width), np.int64)
    starts = lengths.cumsum() - lengths
    for pos in range(lengths.max()):
        sums[lengths > pos] += matrix[album_tags[starts[lengths > pos] + pos]]
    scores = sums / FIXED_POINT_SCALE + popularity
    in_block = (offset <= album_tags) & (album_tags < offset + width)
    scores[
        np.arange(len(albums)).repeat(lengths)[in_block], album_tags[in_block] - offset
    ] = -1
    rows, columns, top_scores = best_cells(scores, k, least=0)
    return pa.record_batch(
        {
            "album": albums["album"].take(rows),
            "number": offset + columns,
            "score": top_scores,
        }
    )
