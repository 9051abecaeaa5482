"""Deduplicate runs of lines across a corpus using winnowing (Schleimer et al., 2003), keeping first occurrences.

A run qualifies if it has at least `min_lines` lines or `min_chars` characters. A text's *windows* are the
shortest qualifying runs starting at each line and ending at each line. A window's *fingerprint* is its
minimum line hash. Identical windows select the same line, so no duplicate is missed.

Only fingerprints are shuffled. Repeated fingerprints are expanded to every window that selected them,
and identical windows are joined to their earliest position. Overlapping windows cover a repeated run,
so merging them recovers the full run. Even a line found in a third of all documents produces one row
per occurrence rather than one per pair.

Boilerplate is often shorter than a window, so lines under `min_chars` are also counted across the corpus.
Such a line qualifies alone if it appears in at least `min_docs` documents. Rarer matches are treated as coincidental.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from kinwalk.llm import batches
from kinwalk.operators.skew import salted_join_totals
from kinwalk.sources.scratch import StagedTable, materialize_and_clean_up, stage

_DIGEST_BYTES = 16


def repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 100, min_docs: int = 10
) -> DataFrame:
    """Return the maximal runs to delete as `(doc_id, text_hash, first_line, last_line)`, with zero-based line numbers.

    A line is deleted if and only if it belongs to a qualifying run that also starts at an earlier position,
    ordered by `doc_id` (nulls first) and then line number. Lines are split on line feeds and trimmed before
    comparison. Blank lines are ignored when matching and grouped with the preceding line. Rows sharing
    an ID are distinguished and ordered by `text_hash`; rows that match on both count as one document.
    The default of 100 characters covers any line of more than 50 words. A single line of any length
    qualifies if it appears in at least `min_docs` documents; `min_docs=1` deletes every later copy of a line.
    """
    if min(min_lines, min_chars, min_docs) < 1:
        raise ValueError("min_lines, min_chars and min_docs must be positive")
    texts = batches.select_texts(docs).selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "text"
    )

    def find_runs() -> DataFrame:
        windows = _find_duplicate_windows(texts, min_lines, min_chars)
        return _merge(
            windows.unionByName(
                _find_duplicate_common_lines(texts, min_chars, min_docs)
            )
        )

    return materialize_and_clean_up(find_runs)


def delete_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 100, min_docs: int = 10
) -> DataFrame:
    """Remove the `repeated_runs` from each document's `text` and add an `n_lines_deleted` column.

    Other columns are preserved, except that an existing `n_lines_deleted` is overwritten. Null text stays
    null, and text with all lines deleted becomes empty. Supports texts of any length and empty DataFrames.
    """
    runs = repeated_runs(docs, min_lines, min_chars, min_docs)
    deletions = StagedTable(
        runs.groupBy(struct("doc_id", "text_hash").alias("document")).agg(
            expr("array_sort(collect_list(struct(first_line, last_line))) AS runs"),
            expr("sum(last_line - first_line + 1) AS n_lines_deleted"),
        )
    )
    join_key = (
        "named_struct('doc_id', bigint(doc_id), 'text_hash', xxhash64(string(text)))"
    )
    retained_slices = """zip_with(
        array_prepend(runs.last_line, -1), array_append(runs.first_line, size(lines)),
        (after, before) -> slice(lines, after + 2, before - after - 1))"""
    # Bind the lines to a lambda argument so the text is split only once, regardless of the number of runs.
    deduped_text = rf"transform(array(split(row.text, '\n')), lines -> array_join(flatten({retained_slices}), '\n'))[0]"
    row = col("row").withField(
        "text", expr(f"if(runs IS NULL, row.text, {deduped_text})")
    )
    return (
        docs.selectExpr("struct(*) AS row", f"{join_key} AS document")
        .join(deletions.lookup(), "document", "left")
        .select(
            row.withField(
                "n_lines_deleted", expr("coalesce(n_lines_deleted, 0)")
            ).alias("row")
        )
        .select("row.*")
    )


def find_original_versions(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return `(doc_id, text)` for the `originals` from which rows of `docs` were derived by deleting lines.

    A match has the same ID, is longer, and contains the derived text's longest line. The join uses hashes
    of `docs` rather than its text.
    """
    longest_line = r"array_max(transform(split(text, '\n'), line -> struct(octet_length(line), xxhash64(line) AS hash)))"
    signatures = batches.select_texts(docs).selectExpr(
        "doc_id AS id", "octet_length(text) AS n_bytes", f"{longest_line}.hash AS kept"
    )
    has_line = r"exists(split(text, '\n'), line -> xxhash64(line) = kept)"
    is_source = expr(
        f"doc_id = id AND octet_length(text) > n_bytes AND n_bytes > 0 AND {has_line}"
    )
    return batches.select_texts(originals).join(
        StagedTable(signatures).lookup(), is_source, "left_semi"
    )


def _find_duplicate_windows(
    texts: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    schema = """doc_id bigint, text_hash bigint, fingerprint bigint, context binary,
        windows array<struct<skip: int, length: int, first_line: int, last_line: int>>"""
    fingerprints = stage(
        batches.map_slices(texts, partial(_winnow, min_lines, min_chars), schema)
    )
    duplicate_counts = (
        fingerprints.groupBy("fingerprint")
        .agg(expr("count(1) AS n_members"))
        .filter("n_members > 1")
    )
    candidates = stage(
        salted_join_totals(
            fingerprints, duplicate_counts, "fingerprint", "doc_id, text_hash, windows"
        )
        .selectExpr("doc_id", "text_hash", "context", "inline(windows)")
        .selectExpr(
            f"substring(context, skip * {_DIGEST_BYTES} + 1, length * {_DIGEST_BYTES}) AS content",
            "struct(doc_id, text_hash, first_line, last_line) AS place",
        )
    )
    totals = candidates.groupBy("content").agg(
        expr("min(place) AS earliest"), expr("count(1) AS n_members")
    )
    matched = salted_join_totals(
        candidates, totals.filter("n_members > 1"), "content", "place"
    )
    return matched.filter("place > earliest").select("place.*")


def _find_duplicate_common_lines(
    texts: DataFrame, min_chars: int, min_docs: int
) -> DataFrame:
    """Return all but the first occurrence of each short line that appears in at least `min_docs` documents."""
    schema = (
        "doc_id bigint, text_hash bigint, first_line int, last_line int, content binary"
    )
    short_lines = batches.map_slices(
        texts, partial(_extract_short_lines, min_chars), schema
    )
    lines = stage(
        short_lines.selectExpr(
            "content", "struct(doc_id, text_hash, first_line, last_line) AS place"
        )
    )
    totals = lines.groupBy("content").agg(
        expr("min(place) AS earliest"),
        expr("count(1) AS n_members"),
        # Wrap the key in a struct so documents with a null ID are also counted.
        expr("count(DISTINCT struct(place.doc_id, place.text_hash)) AS n_docs"),
    )
    common_lines = totals.filter(f"n_members > 1 AND n_docs >= {min_docs}").drop(
        "n_docs"
    )
    return (
        salted_join_totals(lines, common_lines, "content", "place")
        .filter("place > earliest")
        .select("place.*")
    )


def _merge(windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows within each document."""
    window_spec = "PARTITION BY doc_id, text_hash ORDER BY first_line, last_line"
    prev_max_end = f"max(last_line) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        windows.distinct()
        .selectExpr("*", f"coalesce(first_line > {prev_max_end} + 1, true) AS opens")
        .selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS run")
        .groupBy("doc_id", "text_hash", "run")
        .agg(expr("min(first_line) AS first_line"), expr("max(last_line) AS last_line"))
        .drop("run")
    )


class _Lines(NamedTuple):
    """Trimmed lines, each with its source text index and its line range, including trailing blank lines."""

    values: pa.Array
    owner: np.ndarray
    first_line: np.ndarray
    last_line: np.ndarray


def _extract_nonblank_lines(texts: pa.Array) -> _Lines:
    split_texts = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(split_texts.flatten())
    offsets = batches.lengths_to_offsets(pc.list_value_length(split_texts).to_numpy())
    nonblank_idx = np.flatnonzero(pc.utf8_length(lines).to_numpy())
    lines = lines.take(nonblank_idx)
    text_idx = batches.offsets_to_run_ids(offsets)[nonblank_idx]
    first_line = nonblank_idx - offsets[text_idx]
    last_line = (
        np.minimum(np.append(nonblank_idx, offsets[-1])[1:], offsets[text_idx + 1])
        - offsets[text_idx]
        - 1
    )
    return _Lines(lines, text_idx, first_line, last_line)


def _hash_lines(lines: pa.Array) -> list[bytes]:
    return list(map(xxhash.xxh3_128_digest, lines.cast(pa.binary()).to_pylist()))


def _extract_short_lines(min_chars: int, batch: pa.RecordBatch) -> batches.Columns:
    """Return the position and digest of each line under `min_chars`. Longer lines already form their own windows."""
    lines, text_idx, first_line, last_line = _extract_nonblank_lines(batch["text"])
    short_idx = np.flatnonzero(pc.utf8_length(lines).to_numpy() < min_chars)
    return (
        batch["doc_id"].take(text_idx[short_idx]),
        batch["text_hash"].take(text_idx[short_idx]),
        first_line[short_idx],
        last_line[short_idx],
        _hash_lines(lines.take(short_idx)),
    )


def _winnow(min_lines: int, min_chars: int, batch: pa.RecordBatch) -> batches.Columns:
    """Return one row per fingerprint, with the surrounding line digests and the windows that selected it."""
    lines, text_idx, first_line, last_line = _extract_nonblank_lines(batch["text"])
    digests = b"".join(_hash_lines(lines))
    hashes = np.frombuffer(digests, "<i8")[::2]

    starts, ends = _find_window_bounds(
        pc.utf8_length(lines).to_numpy(), text_idx, min_lines, min_chars
    )
    min_idx = starts
    for step in range(1, min_lines):
        candidate_idx = np.minimum(starts + step, ends)
        min_idx = np.where(
            hashes[candidate_idx] <= hashes[min_idx], candidate_idx, min_idx
        )
    order = np.argsort(min_idx, kind="stable")
    min_idx = min_idx[order]
    starts = starts[order]
    ends = ends[order]

    offsets = batches.run_offsets(min_idx)
    anchors = min_idx[offsets[:-1]]
    context_starts = np.minimum.reduceat(starts, offsets[:-1])
    context_ends = np.maximum.reduceat(ends, offsets[:-1]) + 1
    byte_ranges = zip(
        (context_starts * _DIGEST_BYTES).tolist(),
        (context_ends * _DIGEST_BYTES).tolist(),
    )
    windows = pa.StructArray.from_arrays(
        [
            starts - context_starts[batches.offsets_to_run_ids(offsets)],
            ends - starts + 1,
            first_line[starts],
            last_line[ends],
        ],
        ["skip", "length", "first_line", "last_line"],
    )
    return (
        batch["doc_id"].take(text_idx[anchors]),
        batch["text_hash"].take(text_idx[anchors]),
        hashes[anchors],
        [digests[start:end] for start, end in byte_ranges],
        batches.to_list_array(offsets, windows),
    )


def _find_window_bounds(
    lengths: np.ndarray, text_idx: np.ndarray, min_lines: int, min_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last line index of each distinct window. `text_idx` maps each line to its source text."""
    line_idx = np.arange(len(lengths))
    offsets = batches.lengths_to_offsets(lengths)
    forward_ends = (
        np.minimum(
            line_idx + min_lines, np.searchsorted(offsets, offsets[:-1] + min_chars)
        )
        - 1
    )
    backward_starts = np.maximum(
        line_idx - min_lines + 1,
        np.searchsorted(offsets, offsets[1:] - min_chars, "right") - 1,
    )
    is_new = forward_ends[np.maximum(backward_starts, 0)] != line_idx
    starts = np.concatenate([line_idx, backward_starts[is_new]])
    ends = np.concatenate([forward_ends, line_idx[is_new]])
    text_idx = np.append(text_idx, -1)
    in_same_text = text_idx[starts] == text_idx[ends]
    return starts[in_same_text], ends[in_same_text]
