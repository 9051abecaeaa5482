"""Language identification with a byte-level bidirectional GRU.

Every byte is classified, and a document's probabilities are the mean over its bytes. For speed, the windows of a
text are processed in parallel, each initialized with an estimate of its neighbours' hidden states. Windows with
inaccurate estimates are recomputed until convergence. The result matches one bidirectional pass over the full text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinwalk.llm import batches, recurrent
from kinwalk.llm.sampling import balanced_sample, class_sizes

UNDETERMINED = "und"
TRAINING_BYTES = 128
WINDOW_BYTES = 512
# Absolute tolerance for comparing hidden states, which range from -1 to 1.
_SAME_STATE = 1e-4
# After this many passes the text evidently has long-range dependencies, so a window waits for its neighbour to converge.
_EAGER_PASSES = 3
_WINDOWS_AT_ONCE = 512


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: recurrent.BidirectionalGRU

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_rows: int = 1_200,
        n_hidden: int = 8,
        n_steps: int = 200,
    ) -> LanguageModel:
        """Train on every byte of a language-balanced sample of at most `max_rows` rows from `docs(text, lang)`.

        Backpropagation is truncated every `TRAINING_BYTES`. Rows are deduplicated, and those with no language or
        no letters are ignored; if none remain, the only language is `und`. The defaults suit a handful of
        languages. Distinguishing many more requires more rows, hidden units and steps.
        """
        labelled = docs.filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'").selectExpr(
            "string(lang) AS label", "text"
        )
        sample = balanced_sample(
            labelled, class_sizes(labelled), "text", max_rows
        ).toArrow()
        if not sample.num_rows:
            return cls(
                [UNDETERMINED],
                recurrent.BidirectionalGRU.random(1, 1, np.random.default_rng(0)),
            )
        languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
        windows, doc_idx = _split_byte_windows(
            sample["text"].combine_chunks(), TRAINING_BYTES
        )
        return cls(
            languages.tolist(),
            recurrent.train(windows.T, labels[doc_idx], n_hidden, n_steps),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, lang_pred, score, probabilities)` for each row of `docs`, based only on its text.

        `probabilities` is ordered like `self.languages`, and `score` is its maximum; ties go to the first language.
        Text that is null or has no letters is labelled `und`, with a score of 0 and null probabilities.
        """
        texts = batches.select_texts(docs).selectExpr(
            "doc_id", r"if(text RLIKE r'\p{L}', text, '') AS text"
        )
        schema = (
            "doc_id bigint, lang string, probabilities array<double>, n_bytes bigint"
        )
        return batches.map_slices(texts, self._pool, schema).selectExpr(
            "doc_id",
            f"if(n_bytes > 0, lang, '{UNDETERMINED}') AS lang_pred",
            f"if(lang_pred = '{UNDETERMINED}', 0, array_max(probabilities)) AS score",
            "if(n_bytes > 0, probabilities, NULL) AS probabilities",
        )

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, first_byte, last_byte, lang)` for the single-language byte spans that cover each text."""
        schema = "doc_id bigint, first_byte bigint, last_byte bigint, lang string"
        return batches.map_slices(batches.select_texts(docs), self._runs, schema)

    def _label(
        self, windows: np.ndarray, doc_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield window indices and their probabilities. Later results for a window supersede earlier ones."""
        final_states = np.zeros(
            (2, len(windows), self.network.recurrent.shape[-1]), np.float32
        )
        for window_idx in _split_into_batches(np.arange(len(windows))):
            final_states[:, window_idx] = self.network.guess_last_states(
                windows[window_idx].T, WINDOW_BYTES // 4
            )
        initial_states = _propagate_hidden_states(final_states, doc_idx)
        pending = np.arange(len(windows))
        n_passes = 0
        while len(pending):
            for window_idx in _split_into_batches(pending):
                probabilities, final_states[:, window_idx] = self.network.read(
                    windows[window_idx].T.copy(), initial_states[:, window_idx]
                )
                yield window_idx, probabilities
            propagated_states = _propagate_hidden_states(final_states, doc_idx)
            n_passes = n_passes + 1
            is_stale = (
                np.abs(propagated_states - initial_states).max(axis=2) > _SAME_STATE
            )
            if n_passes > _EAGER_PASSES:
                is_stale &= ~_propagate_hidden_states(is_stale, doc_idx)
            initial_states[is_stale], pending = propagated_states[
                is_stale
            ], np.flatnonzero(is_stale.any(axis=0))

    def _pool(self, batch: pa.RecordBatch) -> batches.Columns:
        windows, doc_idx = _split_byte_windows(batch["text"], WINDOW_BYTES)
        window_sums, doc_sums = (
            np.zeros((n, len(self.languages))) for n in (len(windows), batch.num_rows)
        )
        for window_idx, probabilities in self._label(windows, doc_idx):
            window_sums[window_idx] = probabilities.sum(axis=0).T
        np.add.at(doc_sums, doc_idx, window_sums)
        means = doc_sums / np.maximum(doc_sums.sum(axis=1, keepdims=True), 1e-30)
        pooled = batches.to_list_array(
            np.arange(batch.num_rows + 1) * len(self.languages), means.ravel()
        )
        n_bytes = np.diff(batches.flatten_text_bytes(batch["text"])[1])
        return (
            batch["doc_id"],
            pa.array(self.languages).take(means.argmax(axis=1)),
            pooled,
            n_bytes,
        )

    def _runs(self, batch: pa.RecordBatch) -> batches.Columns:
        windows, doc_idx = _split_byte_windows(batch["text"], WINDOW_BYTES)
        labels = np.zeros(windows.shape, np.int16)
        for window_idx, probabilities in self._label(windows, doc_idx):
            labels[window_idx] = probabilities.argmax(axis=1).T
        labels = labels[windows != recurrent.PADDING]
        offsets = batches.flatten_text_bytes(batch["text"])[1]
        bounds = np.union1d(batches.run_offsets(labels), offsets)
        span_doc_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        span_langs = pa.array(self.languages).take(labels[bounds[:-1]])
        return (
            batch["doc_id"].take(span_doc_idx),
            bounds[:-1] - offsets[span_doc_idx],
            bounds[1:] - offsets[span_doc_idx] - 1,
            span_langs,
        )


def _split_byte_windows(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into windows padded to `width` bytes, and return them with each window's document index."""
    data, offsets = batches.flatten_text_bytes(texts)
    n_bytes = np.diff(offsets)
    doc_idx, window_pos = batches.expand_ranges(
        np.zeros(len(texts), np.int64), -(-n_bytes // width)
    )
    windows = np.full((len(doc_idx), width), recurrent.PADDING, np.uint8)
    data_mask = np.arange(width) < (n_bytes[doc_idx] - window_pos * width)[:, None]
    windows[data_mask] = np.minimum(data, recurrent.PADDING - 1)
    return windows, doc_idx


def _split_into_batches(indices: np.ndarray) -> list[np.ndarray]:
    return (
        np.array_split(indices, -(-len(indices) // _WINDOWS_AT_ONCE))
        if len(indices)
        else []
    )


def _propagate_hidden_states(
    final_states: np.ndarray, doc_idx: np.ndarray
) -> np.ndarray:
    """Return each window's initial states: forward from the previous window and backward from the next."""
    initial_states = np.zeros_like(final_states)
    prev_idx = np.flatnonzero(doc_idx[1:] == doc_idx[:-1])
    initial_states[0, prev_idx + 1], initial_states[1, prev_idx] = (
        final_states[0, prev_idx],
        final_states[1, prev_idx + 1],
    )
    return initial_states
