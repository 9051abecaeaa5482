"""Exact nearest-neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2014).

Each code is split into `m` segments, with one hash table per segment. Search step `s` probes table
`s mod m` for values that differ from the query's segment in exactly `s div m` bits. Any code not found in
steps 0 to `s` has a total Hamming distance greater than `s`. A query can therefore stop once its k-th best
verified distance is at most `s`, without missing any ties.

The distinct codes are partitioned into shards of bounded size, and the queries into blocks. Each task searches
one block against one shard (a tile), and the per-shard results are merged.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kinwalk.llm import batches
from kinwalk.operators.skew import salted_join_totals, top_n_per_group
from kinwalk.sources.scratch import StagedTable, materialize_and_clean_up, stage

SHARD_CODES = 1 << 20
BLOCK_QUERIES = 1 << 14
_QUERIES_AT_ONCE = 64
_CANDIDATES_AT_ONCE = 1 << 20


def sign_codes(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Binarize vectors into `(id, code)`: one bit per coordinate, set if positive, zero-padded to whole bytes.

    A null or NaN coordinate gives a zero bit. A null or empty vector gives a null code.
    """
    df = vectors.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    return batches.map_slices(df, _pack_sign_bits, "id bigint, code binary")


def nearest_codes(
    queries: DataFrame, corpus: DataFrame, k: int = 10, skip_own_id: bool = True
) -> DataFrame:
    """Return `(query_id, rank, neighbor_id, distance)` for each query's exact `k` nearest neighbours in `corpus`.

    Both inputs have `id` and a binary `code`. Ties in Hamming distance go to the smaller id. Shorter codes
    are zero-padded to the longest. Rows are deduplicated, and an id with several codes uses its minimum
    distance. Rows with a null id are ignored, as are corpus rows with a null code. A query with no code
    or no neighbours produces one row in which every column except `query_id` is null.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, corpus = (
        df.selectExpr("bigint(id) AS id", "code").dropna(subset="id")
        for df in (queries, corpus)
    )
    return materialize_and_clean_up(
        lambda: _find_neighbors(
            stage(queries.distinct()), corpus.dropna().distinct(), k, skip_own_id
        )
    )


def _find_neighbors(
    queries: DataFrame, corpus: DataFrame, k: int, skip_own_id: bool
) -> DataFrame:
    fetch_k = k + skip_own_id
    # Only the `fetch_k` smallest ids per code can appear in a result, and each distinct query code is searched once.
    corpus_codes = StagedTable(
        top_n_per_group(corpus, ["code"], "id", fetch_k).drop("rank"),
        n_bytes="max(length(code))",
    )
    query_codes = StagedTable(
        queries.dropna().groupBy("code").agg(expr("count(1) AS n_members")),
        n_bytes="max(length(code))",
    )
    n_bytes = max(
        corpus_codes.measures["n_bytes"] or 1, query_codes.measures["n_bytes"] or 1
    )

    n_shards = corpus_codes.count // SHARD_CODES + 1
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        query_codes.count // BLOCK_QUERIES + 1, math.ceil(n_cores / n_shards)
    )
    shards = corpus_codes.rows.selectExpr(
        "id",
        "code",
        f"pmod(xxhash64(id), {n_shards}) AS shard",
        f"explode(sequence(0L, {n_blocks - 1})) AS block",
    )
    blocks = query_codes.rows.selectExpr(
        "NULL",
        "code",
        f"explode(sequence(0L, {n_shards - 1}))",
        f"pmod(xxhash64(code), {n_blocks})",
    )
    tiles = shards.union(blocks).selectExpr(
        "id", "code", f"int(shard * {n_blocks} + block) AS tile"
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, n_bytes, fetch_k)

    candidates = (
        tiles.repartitionById(n_shards * n_blocks, "tile")
        .groupBy("tile")
        .applyInArrow(search, "code binary, distance int, neighbor_id bigint")
    )
    merged = top_n_per_group(candidates, ["code"], "distance, neighbor_id", fetch_k)
    neighbor_lists = merged.groupBy("code").agg(
        expr("collect_list(struct(distance, neighbor_id)) AS nearest")
    )
    neighbors = salted_join_totals(
        queries.dropna(), neighbor_lists.join(query_codes.rows, "code"), "code", "id"
    )
    neighbors = neighbors.selectExpr("id AS query_id", "inline(nearest)")
    if skip_own_id:
        neighbors = neighbors.filter("neighbor_id <> query_id")
    neighbors = neighbors.groupBy("query_id", "neighbor_id").agg(
        expr("min(distance) AS distance")
    )
    ranked = top_n_per_group(neighbors, ["query_id"], "distance, neighbor_id", k)
    query_ids = queries.selectExpr("id AS query_id").distinct()
    return query_ids.join(ranked, "query_id", "left").select(
        "query_id", "rank", "neighbor_id", "distance"
    )


class MultiIndex:
    """Multi-index hash tables for one shard. `codes` has one row of bytes per entry in `ids`."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        self._words = _to_uint64_words(codes)
        self._ids = ids
        # Segments of about log2(n) bits give roughly one code per bucket.
        n_bits = 8 * codes.shape[1]
        self._bounds = np.linspace(
            0, n_bits, math.ceil(n_bits / len(ids).bit_length()) + 1
        ).astype(int)
        self._tables = []
        for values, width in zip(self._segments(codes), np.diff(self._bounds)):
            offsets = batches.lengths_to_offsets(
                np.bincount(values, minlength=1 << width)
            )
            self._tables.append(
                (offsets, np.argsort(values), np.bitwise_count(np.arange(1 << width)))
            )
        self.n_verified = 0

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's `k` nearest distinct ids as an array with three rows: query index, distance and id."""
        words = _to_uint64_words(queries)
        segments = self._segments(queries)
        top_k = np.empty((3, 0), np.int64)
        kth_distance = np.full(len(queries), self._bounds[-1])
        active_queries, step = np.arange(len(queries)), 0
        while len(active_queries):
            radius, table_idx = divmod(step, len(self._tables))
            offsets, postings, popcounts = self._tables[table_idx]
            flip_masks = np.flatnonzero(popcounts == radius)
            for query_slice in batches.slice_by_cost(
                np.full(len(active_queries), len(flip_masks)), _CANDIDATES_AT_ONCE
            ):
                buckets = (
                    segments[table_idx][active_queries[query_slice], None] ^ flip_masks
                ).ravel()
                starts = offsets[buckets]
                sizes = offsets[buckets + 1] - offsets[buckets]
                for bucket_slice in batches.slice_by_cost(sizes, _CANDIDATES_AT_ONCE):
                    probes, slots = batches.expand_ranges(
                        starts[bucket_slice], sizes[bucket_slice]
                    )
                    query_idx = active_queries[query_slice][
                        (probes + bucket_slice.start) // len(flip_masks)
                    ]
                    code_idx = postings[slots]
                    distance = np.bitwise_count(
                        words[query_idx] ^ self._words[code_idx]
                    ).sum(axis=1, dtype=np.int64)
                    in_range = distance <= kth_distance[query_idx]
                    top_k = _keep_top_k(
                        np.hstack(
                            [
                                top_k,
                                [
                                    query_idx[in_range],
                                    distance[in_range],
                                    self._ids[code_idx[in_range]],
                                ],
                            ]
                        ),
                        k,
                        kth_distance,
                    )
                    self.n_verified += len(code_idx)
            active_queries = active_queries[kth_distance[active_queries] > step]
            step += 1
        return top_k

    def _segments(self, codes: np.ndarray) -> list[np.ndarray]:
        segments = []
        for start, end in pairwise(self._bounds):
            values = np.zeros(len(codes), np.int64)
            for column in codes[:, start // 8 : math.ceil(end / 8)].T:
                values = values << 8 | column
            segments.append(values >> (-end % 8) & (1 << end - start) - 1)
        return segments


def _keep_top_k(candidates: np.ndarray, k: int, kth_distance: np.ndarray) -> np.ndarray:
    """Keep each query's top `k` distinct ids by distance, then id. Update `kth_distance` in place if it has `k`."""
    query_idx, distance, neighbor_id = candidates = candidates[
        :, np.lexsort(candidates[[1, 2, 0]])
    ]
    candidates = candidates[
        :,
        np.union1d(
            batches.run_offsets(query_idx)[:-1], batches.run_offsets(neighbor_id)[:-1]
        ),
    ]
    query_idx, distance, neighbor_id = candidates = candidates[
        :, np.lexsort(candidates[::-1])
    ]
    rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    kth_distance[query_idx[rank == k - 1]] = distance[rank == k - 1]
    return candidates[:, rank < k]


def _search_tile(tile: pa.Table, n_bytes: int, k: int) -> pa.Table:
    shard = tile.filter(pc.field("id").is_valid())
    block = tile.filter(pc.field("id").is_null())
    to_matrix = partial(_to_byte_matrix, n_bytes=n_bytes)
    results = [np.empty((3, 0), np.int64)]
    if shard.num_rows and block.num_rows:
        index = MultiIndex(to_matrix(shard["code"]), shard["id"].to_numpy())
        queries = to_matrix(block["code"])
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            results.append(
                index.search(queries[start : start + _QUERIES_AT_ONCE], k)
                + [[start], [0], [0]]
            )
    query_idx, distance, neighbor_id = np.hstack(results)
    return pa.table(
        {
            "code": block["code"].take(query_idx),
            "distance": distance.astype(np.int32),
            "neighbor_id": neighbor_id,
        }
    )


def _to_byte_matrix(codes: pa.ChunkedArray, n_bytes: int) -> np.ndarray:
    data, offsets = batches.flatten_text_bytes(codes.combine_chunks())
    matrix = np.zeros((len(codes), n_bytes), np.uint8)
    matrix[np.arange(n_bytes) < np.diff(offsets)[:, None]] = data
    return matrix


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)


def _pack_sign_bits(batch: pa.RecordBatch) -> batches.Columns:
    lengths = pc.list_value_length(batch["vector"]).fill_null(0).to_numpy()
    offsets = batches.lengths_to_offsets((lengths + 7) // 8)
    bits = np.zeros(8 * offsets[-1], bool)
    bits[batches.expand_ranges(8 * offsets[:-1], lengths)[1]] = (
        batch["vector"].flatten().to_numpy(zero_copy_only=False) > 0
    )
    packed = np.packbits(bits).tobytes()
    return batch["id"], [packed[start:end] or None for start, end in pairwise(offsets)]
