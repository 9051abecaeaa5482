"""Byte-level BPE implemented as a tree reduction.

Token lists form a monoid: combining the encodings of two texts gives the encoding of their concatenation.
A text is recursively halved into short chunks, which are encoded independently. Adjacent chunks are then
merged by re-encoding a window around their boundary. The window expands until the tokens outside it
provably cannot change. This happens at two levels, each with its own correctness argument:

- A regex first pre-tokenizes the text into *pieces*. The window expands to a *safe split point* on each
  side: a position between two characters that no piece spans and that the pattern does not look across.
- A long piece is also halved. A token list is the encoding of its bytes if and only if the same holds for
  every adjacent token pair. The window therefore doubles until re-encoding preserves its outermost tokens.
"""

from __future__ import annotations

import operator
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from kinwalk.llm import batches
from kinwalk.llm.vocabulary import Vocabulary, build_merge_table, read_rank_file

# The pre-tokenization pattern used to train the rank files. `_SAFE_SPLIT_PATTERN` is derived from it.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SAFE_SPLIT_PATTERN = regex.compile(
    r"\S\s|\p{L}\P{L}|\p{N}\P{N}|[^\s\p{L}\p{N}'][\p{L}\p{N}]"
)
_SLICE_BYTES = 4 << 20
_LEAVES_PER_BATCH = 128


def tree_reduce(seq: Sequence, is_leaf: Callable, leaf_fn: Callable, merge: Callable):
    """Recursively halve a sequence, apply `leaf_fn` to each leaf, and merge the results bottom-up."""
    if is_leaf(seq):
        return leaf_fn(seq)
    mid = len(seq) // 2
    return merge(
        tree_reduce(seq[:mid], is_leaf, leaf_fn, merge),
        tree_reduce(seq[mid:], is_leaf, leaf_fn, merge),
    )


class Codec:
    """Executor-side BPE encoder and decoder. `leaf_size` applies to texts and `piece_leaf_size` to pieces."""

    def __init__(
        self, vocabulary: Vocabulary, leaf_size: int = 2048, piece_leaf_size: int = 48
    ):
        self._vocabulary = vocabulary
        self._leaf_size = leaf_size
        self._piece_leaf_size = piece_leaf_size

    def encode(self, texts: Sequence[str]) -> list[array]:
        """Return the token ids of each text. All leaves are encoded in one batch, then merged per text."""
        leaves = (
            tree_reduce(text, self._is_leaf, lambda leaf: [leaf], operator.add)
            for text in texts
        )
        encoded = self._encode_leaves(chain.from_iterable(leaves))
        return [
            tree_reduce(text, self._is_leaf, lambda _: next(encoded), self.join)
            for text in texts
        ]

    def decode(self, ids: Sequence[int]) -> bytes:
        decode_leaf = self._vocabulary.spell_many
        return tree_reduce(
            np.asarray(ids),
            lambda chunk: len(chunk) <= self._leaf_size,
            decode_leaf,
            operator.add,
        )

    def join(self, left: array, right: array) -> array:
        """Merge the encodings of two texts into the encoding of their concatenation."""
        start = next(
            (
                pos
                for pos in range(len(left) - 1, 0, -1)
                if self._is_sure_cut(left, pos)
            ),
            0,
        )
        end = next(
            (pos for pos in range(1, len(right)) if self._is_sure_cut(right, pos)),
            len(right),
        )
        pieces = SPLIT_PATTERN.findall(
            self._vocabulary.spell(left[start:] + right[:end]).decode()
        )
        return (
            left[:start]
            + array("i", chain.from_iterable(map(self._encode_piece, pieces)))
            + right[end:]
        )

    def _is_leaf(self, text: str) -> bool:
        return len(text) <= self._leaf_size or not _SAFE_SPLIT_PATTERN.search(text)

    def _is_sure_cut(self, ids: array, pos: int) -> bool:
        before, after = map(
            self._vocabulary.spell, (ids[max(pos - 4, 0) : pos], ids[pos : pos + 4])
        )
        if after[0] & 0xC0 == 0x80:
            return False
        return bool(
            _SAFE_SPLIT_PATTERN.match(
                before.decode(errors="ignore")[-1] + after.decode(errors="ignore")[0]
            )
        )

    def _encode_leaves(self, leaves: Iterator[str]) -> Iterator[array]:
        """Encode each distinct piece once: short pieces in one batch, and long pieces by tree reduction."""
        matches = (SPLIT_PATTERN.findall(leaf, concurrent=False) for leaf in leaves)
        leaf_pieces = pa.chunked_array(
            batched(matches, _LEAVES_PER_BATCH), pa.list_(pa.string())
        ).combine_chunks()
        pieces = leaf_pieces.flatten().dictionary_encode()
        is_long = pc.binary_length(pieces.dictionary).to_numpy() > self._piece_leaf_size
        short_ids = self._vocabulary.merge_many(pieces.dictionary.filter(~is_long))
        long_ids = pa.array(
            map(self._encode_piece, pieces.dictionary.filter(is_long).to_pylist()),
            short_ids.type,
        )
        piece_rows = (
            np.where(is_long, len(short_ids) + np.cumsum(is_long), np.cumsum(~is_long))
            - 1
        )
        encoded = pa.concat_arrays([short_ids, long_ids]).take(
            piece_rows[pieces.indices.to_numpy()]
        )
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.take(leaf_pieces.offsets).to_pylist()
        return (
            array("i", ids[start:end].tobytes()) for start, end in pairwise(offsets)
        )

    def _encode_piece(self, piece: str) -> list[int]:
        data = piece.encode()
        if data in self._vocabulary.ranks:
            return [self._vocabulary.ranks[data]]
        return tree_reduce(
            data, self._is_piece_leaf, self._vocabulary.merge, self._join_within_piece
        )

    def _is_piece_leaf(self, data: bytes) -> bool:
        return len(data) <= self._piece_leaf_size

    def _join_within_piece(self, left: list[int], right: list[int]) -> list[int]:
        radius = 1
        while True:
            window = left[-radius:] + right[:radius]
            merged = self._vocabulary.merge(self._vocabulary.spell(window))
            if (radius >= len(left) or merged[0] == window[0]) and (
                radius >= len(right) or merged[-1] == window[-1]
            ):
                return left[:-radius] + merged + right[radius:]
            radius *= 2


class Tokenizer:
    """Spark operators for BPE encoding and decoding, backed by a broadcast vocabulary."""

    def __init__(self, spark: SparkSession, rank_file: str):
        batches.limit_arrow_batch_size(spark)
        tokens = read_rank_file(rank_file)
        self._tables = spark.sparkContext.broadcast((tokens, build_merge_table(tokens)))

    def encode(self, docs: DataFrame, and_back: bool = False) -> DataFrame:
        """Return `(doc_id, ids)` for every row of `docs`, regardless of its id. Empty input produces no rows.

        Null or empty text produces no token ids. Special token names are treated as ordinary text, and
        invalid UTF-8 is read as replacement characters. `and_back` adds a round-trip `decoded` column,
        avoiding the second Python worker per task that a separate `decode` call would need.
        """
        tables = self._tables

        def encode_batch(batch: pa.RecordBatch) -> batches.Columns:
            texts = [
                text.decode(errors="replace")
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            codec = Codec(Vocabulary(*tables.value))
            ids = codec.encode(texts)
            offsets = batches.lengths_to_offsets([len(row) for row in ids])
            columns = [
                batch["doc_id"],
                batches.to_list_array(offsets, np.frombuffer(b"".join(ids), np.int32)),
            ]
            return (
                [*columns, list(map(codec.decode, iter_token_ids(columns[1])))]
                if and_back
                else columns
            )

        schema = "doc_id bigint, ids array<int>" + ", decoded binary" * and_back
        return batches.map_slices(
            batches.select_texts(docs), encode_batch, schema, _SLICE_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode arrays of token ids to bytes. A null array gives empty bytes, and an unknown id fails the job."""
        tables = self._tables

        def decode_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = Codec(Vocabulary(*tables.value))
            for column in columns:
                yield pa.array(map(codec.decode, iter_token_ids(column)), pa.binary())
            batches.release_memory()

        return arrow_udf(decode_batches, "binary")(ids)


def iter_token_ids(column: pa.Array) -> Iterator[np.ndarray]:
    """Iterate over the token id arrays in a column, treating null rows as empty."""
    ids = column.flatten().to_numpy()
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return (
        ids[start:end] for start, end in pairwise(batches.lengths_to_offsets(lengths))
    )
