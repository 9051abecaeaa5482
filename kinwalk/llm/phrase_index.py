"""Positional inverted index for exact phrase and proximity search over a corpus.

The index is partitioned by document. A *segment* holds a few megabytes of whole documents with consecutive
word positions, and each row stores one term's positions in one segment. This spreads very frequent terms
across all segments, and each segment is searched independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from kinwalk.llm import batches
from kinwalk.sources.scratch import StagedTable, stage
from kinwalk.sources.tables import write_table

SEGMENT_BYTES = 8 << 20
# Query items are broadcast one block at a time, in blocks of roughly this many bytes.
BLOCK_BYTES = 8 << 20
_CANDIDATES_AT_ONCE = 1 << 20

_POSTINGS = """segment bigint, term string, positions binary,
    documents array<struct<doc_id: bigint, text_hash: bigint, n_words: bigint>>"""
_MATCHES = "segment bigint, place int, doc_id bigint, item_id string, first_word bigint, last_word bigint"


class PhraseIndex:
    """Index stored as `postings(segment, term, positions, documents)`. A segment's null-term row lists its documents.

    `positions` packs sorted little-endian 32-bit integers as binary, which Spark writes much faster than an array.
    Text is tokenized on ASCII whitespace, control characters and punctuation, and A-Z is lowercased.
    Each input row is a separate document regardless of its ID, and null text has no words.
    """

    def __init__(self, postings: DataFrame):
        self.postings = postings

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> PhraseIndex:
        """Index all words in `docs` into a new Parquet table at `path`, or in scratch space if no path is given."""
        texts = batches.select_texts(docs).selectExpr(
            "doc_id", "xxhash64(text) AS text_hash", "text"
        )
        postings = batches.map_slices(
            texts,
            partial(_build_postings, iter(range(1 << 32))),
            _POSTINGS,
            SEGMENT_BYTES,
        )
        return cls(write_table(postings, path) if path else stage(postings))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PhraseIndex:
        return cls(spark.read.schema(_POSTINGS).parquet(path))

    def documents(self) -> DataFrame:
        """Return `(segment, place, doc_id, text_hash, n_words)` for each indexed row, keyed by `(segment, place)`."""
        exploded = self.postings.selectExpr(
            "segment", "posexplode(documents) AS (place, document)"
        )
        return exploded.select("segment", "place", "document.*")

    def matches(self, items: DataFrame, window: int, slop: int = 0) -> DataFrame:
        """Search for `items(item_id, text)` and return `(segment, place, doc_id, item_id, first_word, last_word)`.

        Each item is split into sliding windows of `window` words; a shorter item forms one window. A window matches
        where its words appear in order with at most `slop` intervening words, each at its earliest possible position.
        Overlapping matches for the same item are merged into one span; word positions are zero-based.
        Items with a null ID or no words never match. `item_id` is returned as a string.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive, and slop must not be negative")
        spark = items.sparkSession
        items = (
            items.selectExpr("string(item_id) AS item_id", "string(text) AS text")
            .dropna()
            .distinct()
        )
        items = StagedTable(items, n_bytes="sum(octet_length(item_id || text))")
        n_blocks = math.ceil((items.measures["n_bytes"] or 1) / BLOCK_BYTES)

        results = []
        for block in range(n_blocks):
            windows = _build_query_windows(
                items.rows.filter(f"pmod(xxhash64(*), {n_blocks}) = {block}").toArrow(),
                window,
            )
            terms = spark.createDataFrame(
                pa.table({"wanted": pa.concat_arrays([windows.terms, pa.array([""])])})
            )
            postings = self.postings.join(
                broadcast(terms), expr("coalesce(term, '') = wanted"), "left_semi"
            )
            broadcast_windows = spark.sparkContext.broadcast(windows)
            results.append(
                stage(
                    batches.map_groups(
                        postings,
                        "segment",
                        partial(_search_batch, broadcast_windows, slop),
                        _MATCHES,
                    )
                )
            )
            broadcast_windows.unpersist()
        return reduce(DataFrame.union, results)


def _build_query_windows(items: pa.Table, window: int) -> SimpleNamespace:
    """Build sliding windows for a block of items. Each is a `start` and `length` in `words`, which indexes `terms`."""
    words, offsets = batches.split_words(
        items["text"].combine_chunks(), batches.SPACES_AND_PUNCTUATION
    )
    encoded = words.dictionary_encode()
    n_words = np.diff(offsets)
    item_idx, start = batches.expand_ranges(
        offsets[:-1], np.maximum(n_words - window + 1, n_words > 0)
    )
    return SimpleNamespace(
        terms=encoded.dictionary,
        words=encoded.indices.to_numpy(),
        item_ids=items["item_id"].combine_chunks(),
        item=item_idx,
        start=start,
        length=np.minimum(n_words, window)[item_idx],
    )


class _Segment:
    """One segment's posting lists for the query terms, stored as a sorted array of `term << 32 | position` keys."""

    def __init__(self, rows: pa.RecordBatch, terms: pa.Array):
        self.documents = rows["documents"].flatten()
        self.starts = batches.lengths_to_offsets(
            self.documents.field("n_words").to_numpy()
        )
        term_ids = pc.index_in(rows["term"], terms)
        order = pc.sort_indices(term_ids)[: len(term_ids) - term_ids.null_count]
        positions, byte_offsets = batches.flatten_text_bytes(
            rows["positions"].take(order)
        )
        self._sizes = np.zeros(len(terms), np.int64)
        self._sizes[term_ids.take(order).to_numpy()] = np.diff(byte_offsets) // 4
        self._offsets = batches.lengths_to_offsets(self._sizes)
        keys = batches.offsets_to_run_ids(self._offsets) << 32 | positions.view("<i4")
        self._keys = np.append(keys, len(terms) + 1 << 32)

    def place_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row indices and first and last positions of matches for equal-length phrases.

        Candidate starts are the rarest term's positions minus its offset in the phrase. They are intersected
        with the other posting lists in ascending frequency order, so long lists need only a few lookups.
        """
        candidate_rows = np.flatnonzero(self._sizes[phrases].all(axis=1))
        phrases, length = phrases[candidate_rows], phrases.shape[1]
        frequency_order = np.argsort(self._sizes[phrases], axis=1)
        rarest = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        for chunk in batches.slice_by_cost(
            self._sizes[rarest] * (slop + 1), _CANDIDATES_AT_ONCE
        ):
            row, entry = batches.expand_ranges(
                self._offsets[rarest[chunk]], self._sizes[rarest[chunk]]
            )
            row += chunk.start
            first = ((self._keys[entry] & 0xFFFFFFFF) - frequency_order[row, 0])[
                :, None
            ] - np.arange(slop + 1)
            row = np.repeat(row, slop + 1)
            first = first.ravel()
            for rank in range(1, length):
                offset = frequency_order[row, rank]
                is_match = (
                    self._next(phrases[row, offset], first + offset)
                    <= first + offset + slop
                )
                row, first = row[is_match], first[is_match]

            is_match = self._next(phrases[row, 0], first) == first
            row, first = row[is_match], first[is_match]
            last = first
            limit = np.minimum(
                first + length + slop, self.starts[self.place_of(first) + 1]
            )
            for offset in range(1, length):
                last = np.minimum(self._next(phrases[row, offset], last + 1), limit)
            yield candidate_rows[row[last < limit]], first[last < limit], last[
                last < limit
            ]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or a value past the end if none."""
        base = terms.astype(np.int64) << 32
        return self._keys[np.searchsorted(self._keys, base + positions)] - base


def _build_postings(numbers: Iterator[int], batch: pa.RecordBatch) -> batches.Columns:
    chunks = batches.split_batch(batch, batches.SLICE_BYTES)
    words, offsets = zip(
        *(
            batches.split_words(chunk["text"], batches.SPACES_AND_PUNCTUATION)
            for chunk in chunks
        )
    )
    encoded = pa.concat_arrays(words).dictionary_encode()
    n_words = np.concatenate(list(map(np.diff, offsets)))
    keys = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << 32 | np.arange(len(encoded))
    )
    n_terms = len(encoded.dictionary)
    byte_offsets = 4 * np.append(batches.run_offsets(keys >> 32), len(keys)).astype(
        np.int32
    )
    documents = pa.StructArray.from_arrays(
        [batch["doc_id"], batch["text_hash"], n_words],
        ["doc_id", "text_hash", "n_words"],
    )
    return (
        np.full(n_terms + 1, TaskContext.get().partitionId() << 32 | next(numbers)),
        pa.concat_arrays([encoded.dictionary, pa.nulls(1, pa.string())]),
        pa.Array.from_buffers(
            pa.binary(),
            n_terms + 1,
            [None, *map(pa.py_buffer, (byte_offsets, keys.astype("<i4")))],
        ),
        batches.to_list_array(
            np.append(np.zeros(n_terms + 1, np.int32), len(documents)), documents
        ),
    )


def _search_batch(
    shared: Broadcast, slop: int, batch: pa.RecordBatch, offsets: np.ndarray
) -> batches.Columns:
    results = [
        _search_segment(shared.value, slop, batch.slice(start, end - start))
        for start, end in pairwise(offsets)
    ]
    return [pa.concat_arrays(map(pa.array, column)) for column in zip(*results)]


def _search_segment(
    windows: SimpleNamespace, slop: int, rows: pa.RecordBatch
) -> batches.Columns:
    segment = _Segment(rows, windows.terms)
    spans = [np.empty((3, 0), np.int64)]
    for length in batches.distinct(windows.length):
        window_idx = np.flatnonzero(windows.length == length)
        for chunk in np.array_split(
            window_idx, len(window_idx) * length // _CANDIDATES_AT_ONCE + 1
        ):
            phrases = windows.words[windows.start[chunk, None] + np.arange(length)]
            spans += [
                _merge_overlapping_spans(windows.item[chunk[row]], *bounds)
                for row, *bounds in segment.occurrences(phrases, slop)
            ]
    item_idx, first, last = _merge_overlapping_spans(*np.hstack(spans))
    doc_idx = segment.place_of(first)
    return (
        np.full(len(doc_idx), rows["segment"][0].as_py()),
        doc_idx,
        segment.documents.field("doc_id").take(doc_idx),
        windows.item_ids.take(item_idx),
        first - segment.starts[doc_idx],
        last - segment.starts[doc_idx],
    )


def _merge_overlapping_spans(
    item: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Merge overlapping spans for each item."""
    starts = np.sort(item << 32 | first)
    ends = np.sort(item << 32 | last)
    is_new_span = starts > np.append(-1, ends)[:-1]
    return np.stack(
        [
            starts[is_new_span] >> 32,
            starts[is_new_span] & 0xFFFFFFFF,
            ends[np.roll(is_new_span, -1)] & 0xFFFFFFFF,
        ]
    )
