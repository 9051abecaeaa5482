"""Executor-side path construction and root packing for large forests, using batched Arrow messages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinwalk.functions import parcels
from kinwalk.functions.shipping import register_module_by_value

register_module_by_value(__name__)

_LINKS_PER_BATCH = 250_000
_EMPTY_PATHS = pa.record_batch(
    [[], [], []],
    pa.schema(
        {"tree": pa.int64(), "start": pa.string(), "above": pa.list_(pa.string())}
    ),
)


def paths_from_below(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield `(tree, start, above, address)` for each link in a level, prepending its parent to the parent's path.

    Messages with the parent paths must arrive first and are buffered in memory. The links
    `(tree, child, parent, next_address)` are then streamed.
    """
    parent_paths = _EMPTY_PATHS
    for is_path_group, group in groupby(
        parcels.contents(batches), lambda batch: "above" in batch.column_names
    ):
        if is_path_group:
            parent_paths = pa.concat_batches(list(group))
            continue
        for links in parcels.coalesce_batches(group):
            for start in range(0, len(links), _LINKS_PER_BATCH):
                yield _extend_paths(links.slice(start, _LINKS_PER_BATCH), parent_paths)


def _extend_paths(
    links: pa.RecordBatch, parent_paths: pa.RecordBatch
) -> pa.RecordBatch:
    def index_join_keys(
        batch: pa.RecordBatch, node_col: str, index_col: str
    ) -> pa.Table:
        return pa.table(
            {
                "tree": batch["tree"].cast(pa.int64()),
                "node": batch[node_col],
                index_col: np.arange(len(batch)),
            }
        )

    link_keys = index_join_keys(links, "parent", "link")
    path_keys = index_join_keys(parent_paths, "start", "path")
    joined = link_keys.join(
        path_keys, ["tree", "node"], join_type="left outer", use_threads=False
    )
    links = links.take(joined["link"].combine_chunks())
    suffixes = parent_paths["above"].take(joined["path"].combine_chunks())
    offsets = np.append(0, suffixes.value_lengths().fill_null(0).to_numpy().cumsum())
    node_indices = np.insert(
        np.arange(offsets[-1]) + len(links), offsets[:-1], np.arange(len(links))
    )
    nodes = pa.concat_arrays([links["parent"], suffixes.flatten()]).take(node_indices)
    ancestors = pa.ListArray.from_arrays(
        (offsets + np.arange(len(offsets))).astype(np.int32), nodes
    )
    columns = {
        "tree": links["tree"],
        "start": links["child"],
        "above": ancestors,
        "address": links["next_address"],
    }
    return pa.record_batch(columns)


def copy_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack roots and replicate them to their source buckets, yielding one message per bucket.

    The input must contain all `(tree, leaf, path, bucket, is_target)` rows of each root. Non-source leaves
    have bucket -1. See `operators.root_groups` for the packed root format.
    """
    buffered = list(parcels.contents(batches))
    if not buffered:
        return
    members = pa.concat_batches(buffered)
    buffered.clear()
    order, splits = _depth_first_order(members["tree"].to_numpy(), members["path"])
    heights = members["path"].value_lengths().take(order)
    members = members.drop_columns("path").take(order)
    root_starts = np.flatnonzero(splits == 0)
    offsets = np.append(root_starts, len(members)).astype(np.int32)
    columns = dict(
        leaves=members["leaf"],
        splits=splits,
        buckets=members["bucket"],
        is_target=members["is_target"],
    )
    roots = pa.record_batch(
        {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in columns.items()
        }
    )
    roots = roots.append_column("height", heights.take(root_starts))
    root_indices = pa.record_batch({"root": (splits == 0).cumsum() - 1})
    for bucket, bucket_roots in parcels.split(
        root_indices, members["bucket"].to_numpy()
    ):
        if bucket >= 0:
            copies = roots.take(bucket_roots["root"].unique())
            is_source = pa.ListArray.from_arrays(
                copies["buckets"].offsets, pc.equal(copies["buckets"].values, bucket)
            )
            yield parcels.parcel(
                bucket,
                copies.drop_columns("buckets").append_column("is_source", is_source),
            )


def _depth_first_order(
    trees: np.ndarray, paths: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the depth-first sort order and the depth at which each path merges with the previous one (0 if never)."""
    heights = paths.value_lengths().to_numpy()
    depths = np.arange(1, heights.max() + 1, dtype=np.int16)
    nodes = np.full((len(paths), len(depths)), -1, np.int32)
    nodes[depths <= heights[:, None]] = (
        paths.flatten().dictionary_encode().indices.to_numpy()
    )
    order = np.lexsort((*nodes.T, trees))
    nodes = nodes[order]
    heights = heights[order]
    trees = trees[order]
    last_mismatch_depth = ((nodes[1:] != nodes[:-1]) * depths).max(axis=1)
    merges_with_previous = (trees[1:] == trees[:-1]) & (
        last_mismatch_depth < heights[1:]
    )
    return order, np.append(0, (last_mismatch_depth + 1) * merges_with_previous).astype(
        np.int16
    )
