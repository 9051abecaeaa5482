"""Vectorized executor-side helpers for size-bounded batches and texts stored as flat byte or word arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
SLICE_ROWS = 10_000
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 2 << 20

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
SPACES = b" \t\n\v\f\r"
SPACES_AND_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

Columns = Sequence[pa.Array | np.ndarray | list]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as bigint and `text` as string, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures a limit.

    Without a limit, each of several copies of a text batch takes tens of megabytes of off-heap memory.
    """
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, str(TRANSFER_BYTES))


def release_memory() -> None:
    """Release unused Arrow and NumPy memory. Workers outlive tasks and would otherwise idle at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_slices(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int | None = None,
) -> DataFrame:
    """Apply `work` to batches of about `slice_bytes` bytes. It must return the columns of `schema`."""
    return _map_batches(
        rows,
        partial(_rebatch_by_size, n_bytes=slice_bytes or SLICE_BYTES),
        work,
        schema,
    )


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    max_tasks: int = 0,
) -> DataFrame:
    """Apply `work` to batches of complete groups, passing the group boundary offsets.

    Unlike `applyInArrow`, this processes many small groups per call. The caller must bound the group size.
    """
    grouped_df = rows.repartition(key).sortWithinPartitions(key)
    return _map_batches(
        grouped_df.coalesce(max_tasks) if max_tasks else grouped_df,
        lambda batches: _rebatch_by_group(batches, key),
        lambda batch: work(
            batch, run_offsets(batch[key].to_numpy(zero_copy_only=False))
        ),
        schema,
    )


def _map_batches(
    rows: DataFrame,
    rebatch: Callable,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(work(batch), arrow_schema, strict=True)
        ]
        return pa.record_batch(columns, schema=arrow_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(process_batch, rebatch(batches))
        release_memory()

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def split_batch(batch: pa.RecordBatch, n_bytes: int) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each chunk is a single row or at most `1.5 * n_bytes` bytes."""
    if batch.num_rows > 1 and batch.nbytes > 1.5 * n_bytes:
        yield from split_batch(batch.slice(0, batch.num_rows // 2), n_bytes)
        yield from split_batch(batch.slice(batch.num_rows // 2), n_bytes)
    elif batch.num_rows:
        yield batch


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split large batches and coalesce small ones."""
    buffered = []
    for chunk in (chunk for batch in batches for chunk in split_batch(batch, n_bytes)):
        buffered.append(chunk)
        if (
            sum(batch.nbytes for batch in buffered) >= 0.9 * n_bytes
            or sum(map(len, buffered)) >= SLICE_ROWS
        ):
            combined, buffered = pa.concat_batches(buffered), []
            yield combined
    if buffered:
        yield pa.concat_batches(buffered)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(batch[key].to_numpy(zero_copy_only=False))[-2]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1], [len(values) > 0]])
    )


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand and concatenate ranges, returning each element's range index and value."""
    offsets = lengths_to_offsets(lengths)
    range_ids = offsets_to_run_ids(offsets)
    return range_ids, np.arange(offsets[-1]) + (starts - offsets[:-1])[range_ids]


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Partition elements into consecutive slices, each costing at most `budget` plus the cost of its last element."""
    return (
        slice(start, end)
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(costs)[:-1] // budget)
        )
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class Terms(NamedTuple):
    """The flattened terms of several texts, with offsets marking the text boundaries."""

    values: pa.Array
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> Terms:
    """Split texts into non-empty words on the ASCII `separators`, lowercasing A-Z."""
    data, offsets = flatten_text_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = raw.translate(bytes(range(256)).lower(), separators)
    word_offsets = lengths_to_offsets(ends - starts + 1).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
    )
    return Terms(words, np.searchsorted(starts, offsets))
