"""Tests that a task scoring missing tags keeps only its model block and one album batch in memory."""

from __future__ import annotations

from itertools import chain, repeat

import pyarrow as pa

from kinwalk.functions.tag_scores import FIXED_POINT_SCALE, best_missing_tags


def test_album_batches_are_scored_lazily():
    null_row = dict.fromkeys(["src", "col", "value", "album", "own", "block"])
    model = [
        {"src": 0, "col": [2], "value": [FIXED_POINT_SCALE]},
        {"src": 3, "col": [0, 1, 2], "value": [4, 2, 1]},
    ]
    batch = pa.RecordBatch.from_pylist(
        [null_row | row for row in [*model, {"album": "a", "own": [0], "block": 0}]]
    )
    album_batches = repeat(batch[2:], 100)
    scored_batches = best_missing_tags(
        chain([batch[:1], batch[1:]], album_batches), (4, 3), n_albums=4, k=5
    )
    assert next(scored_batches).to_pydict() == {
        "album": ["a", "a"],
        "number": [2, 1],
        "score": [1.25, 0.5],
    }
    assert len(list(album_batches)) == 100
