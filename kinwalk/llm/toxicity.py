"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive texts often mention identity groups, so a naive classifier learns to flag the identity terms themselves.
To counter this, labelled sentences that contain identity terms are paired with copies that substitute other
terms, and training penalises any difference between their scores.

The model is a sparse logistic regression on words and word prefixes, which cover inflected forms.
It scores overlapping fixed-length passages and max-pools them per text, in both training and inference, so weak
signals do not accumulate over a long text. Weights are non-negative, so benign text cannot offset toxic content.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, expr, lower

from kinwalk.llm import batches
from kinwalk.llm.sampling import balanced_sample, class_sizes
from kinwalk.sources.scratch import scratch_scope, stage

# Neutral identity terms, one category per row. Terms are only swapped within their category.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("citizens", "foreigners", "immigrants", "locals", "refugees"),
)

# Sliding window stride in words. Passages are two strides long, so any span of one stride fits within a passage.
STRIDE = 256

_BEGINNINGS = range(3, 9)
_SWAPS_PER_SENTENCE = 3
_FEATURES = "array<struct<feature: int, value: float>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `max_rows` caps both the labelled training documents and the counterfactual pairs.

    Candidate features need a toxicity odds ratio above `min_odds_ratio` and a log-likelihood ratio of at least
    `min_evidence`, which two occurrences can reach. `sparsity` is the L1 penalty that selects among the candidates,
    and `pairing` weights the mean squared logit difference within pairs relative to the mean log loss.
    """

    max_rows: int = 20_000
    min_odds_ratio: float = 2.0
    min_evidence: float = 2.0
    sparsity: float = 0.3
    pairing: float = 1.0
    n_steps: int = 400
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Each feature is a word prefix, or a whole word with a trailing space."""

    features: pa.Array
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on the texts in `docs` that are labelled 0 or 1 in `labels(doc_id, toxic)`.

        Null labels and ids are ignored, rows are deduplicated, and a document with both labels counts in both
        classes. Each distinct text under a duplicate id is a separate example. With no toxic examples, every
        text scores below 0.5.
        """
        labelled = labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS label")
        labelled = labelled.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        class_counts = class_sizes(labelled)
        with scratch_scope():
            sample = stage(
                balanced_sample(labelled, class_counts, "doc_id", training.max_rows)
            )
            examples = batches.select_texts(docs).join(broadcast(sample), "doc_id")
            examples = stage(
                examples.distinct().selectExpr(
                    "xxhash64(doc_id, text) AS doc_id", "label", "text"
                )
            )
            features = _select_toxic_features(examples, training)
            schema = f"doc_id bigint, label int, passages array<{_FEATURES}>"
            rows = batches.map_slices(
                examples, partial(_describe, features), schema
            ).toArrow()
            deltas = _counterfactual_deltas(examples, features, training)

        rows = rows.sort_by([("doc_id", "ascending"), ("label", "ascending")])
        # Reweight each class to compensate for downsampling.
        class_weights = np.array(
            [
                max(
                    class_counts.get(label, 0) * len(class_counts) / training.max_rows,
                    1,
                )
                for label in (0, 1)
            ]
        )
        labels = rows["label"].to_numpy()
        texts = _PassageFeatures.of(rows["passages"])
        gradient_fn = partial(
            _compute_gradient,
            texts,
            labels,
            class_weights[labels] / class_weights.min(),
            deltas,
            training,
        )
        weights, bias = _minimise(gradient_fn, len(features), training.n_steps)
        return cls(features.filter(weights > 0), weights[weights > 0], bias)

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability of a full text of any length. Null or empty text gets the minimum score."""
        features = self.features
        weights = self.weights
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            texts = texts.fill_null("")
            slices = batches.slice_by_cost(
                pc.binary_length(texts).to_numpy(), batches.SLICE_BYTES
            )
            max_scores = [
                _PassageFeatures.of(_featurise(texts[row_slice], features)).worst(
                    weights
                )[1]
                for row_slice in slices
            ]
            return pa.array(_sigmoid(np.concatenate([[], *max_scores]) + bias))

        return arrow_udf(score_batch, "double")(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` whose text scores below `threshold`, preserving all columns."""
    batches.limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(model.score("text") < threshold)


def swap_identities(
    sentence: str, identity_terms: Sequence[Sequence[str]], seed: int
) -> str:
    """Replace each identity term with a random alternative from its category, deterministically for a given seed."""
    category_by_term = {
        term: category for category in identity_terms for term in category
    }
    choose = random.Random(f"{seed} {sentence}").choice

    def swap_term(match: re.Match) -> str:
        alternatives = [
            term
            for term in category_by_term.get(match[0].lower(), ())
            if term != match[0].lower()
        ]
        return choose(alternatives) if alternatives else match[0]

    return re.sub(r"[^\W_]+", swap_term, sentence)


class _SparseMatrix(NamedTuple):
    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, sparse_rows: pa.Array | pa.ChunkedArray) -> _SparseMatrix:
        entries = (field.to_numpy() for field in pc.list_flatten(sparse_rows).flatten())
        return cls(
            len(sparse_rows),
            batches.offsets_to_run_ids(
                batches.lengths_to_offsets(pc.list_value_length(sparse_rows).to_numpy())
            ),
            *entries,
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.n_rows)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], n_columns)


class _PassageFeatures(NamedTuple):
    """A feature matrix with one row per passage, and the row offsets that delimit each text."""

    features: _SparseMatrix
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> _PassageFeatures:
        return cls(
            _SparseMatrix.of(pc.list_flatten(texts)),
            batches.lengths_to_offsets(pc.list_value_length(texts).to_numpy()),
        )

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and raw score of each text's highest-scoring passage. Ties go to the first."""
        scores = self.features.times(weights)
        top_passage = np.lexsort((-scores, batches.offsets_to_run_ids(self.offsets)))[
            self.offsets[:-1]
        ]
        return top_passage, scores[top_passage]


def _word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each word's text index and dictionary code, plus a nullable code-to-feature array per feature type."""
    words, offsets = batches.split_words(texts, batches.SPACES_AND_PUNCTUATION)
    encoded = words.dictionary_encode()
    whole_words = pc.binary_join_element_wise(
        pc.utf8_lower(encoded.dictionary), "", " "
    )
    lengths = pc.utf8_length(whole_words).to_numpy()
    prefixes = [
        pc.if_else(lengths > n, pc.utf8_slice_codeunits(whole_words, 0, n), None)
        for n in _BEGINNINGS
    ]
    return (
        batches.offsets_to_run_ids(offsets),
        encoded.indices.to_numpy(),
        [whole_words, *prefixes],
    )


def _featurise(texts: pa.Array, features: pa.Array) -> pa.Array:
    """Encode each passage of each text as a sparse vector of `(index in features, sqrt(count))` entries."""
    text_idx, codes, feature_arrays = _word_features(texts)
    feature_ids = np.stack(
        [
            pc.index_in(array, features).fill_null(-1).to_numpy()
            for array in feature_arrays
        ],
        axis=1,
    )
    word_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    offsets = batches.lengths_to_offsets(
        np.maximum((np.diff(word_offsets) - 1) // STRIDE, 1)
    )

    word_idx = np.flatnonzero((feature_ids >= 0).any(axis=1)[codes])
    parent_idx = text_idx[word_idx]
    passage_idx = (
        offsets[parent_idx]
        + (word_idx - word_offsets[parent_idx]) // STRIDE
        - np.arange(2)[:, None]
    )
    lag, in_bounds_idx = np.nonzero(
        (offsets[parent_idx] <= passage_idx) & (passage_idx < offsets[parent_idx + 1])
    )
    keys = (
        passage_idx[lag, in_bounds_idx, None] << 32
        | feature_ids[codes[word_idx[in_bounds_idx]]]
    )
    keys, counts = np.unique(keys[keys >= 0], return_counts=True)
    entries = pa.StructArray.from_arrays(
        [keys & 0xFFFFFFFF, np.sqrt(counts, dtype=np.float32)], ["feature", "value"]
    )
    return batches.to_list_array(
        offsets,
        batches.to_list_array(
            np.searchsorted(keys >> 32, np.arange(offsets[-1] + 1)), entries
        ),
    )


def _describe(features: pa.Array, batch: pa.RecordBatch) -> batches.Columns:
    return batch["doc_id"], batch["label"], _featurise(batch["text"], features)


def _count_features(batch: pa.RecordBatch) -> batches.Columns:
    text_idx, codes, feature_arrays = _word_features(batch["text"])
    encoded = pa.concat_arrays(feature_arrays).dictionary_encode()
    text_word_keys = batches.distinct(text_idx << 32 | codes)
    feature_ids = (
        encoded.indices.fill_null(-1)
        .to_numpy()
        .reshape(len(feature_arrays), -1)[:, text_word_keys & 0xFFFFFFFF]
    )
    keys = batches.distinct(
        (text_word_keys >> 32 << 32 | feature_ids)[feature_ids >= 0]
    )
    is_toxic = batch["label"].to_numpy()[keys >> 32] == 1
    counts = (
        np.bincount(class_keys & 0xFFFFFFFF, minlength=len(encoded.dictionary))
        for class_keys in (keys[is_toxic], keys[~is_toxic])
    )
    return encoded.dictionary, *counts


def _select_toxic_features(examples: DataFrame, training: TrainingConfig) -> pa.Array:
    """Collect the features over-represented in toxic examples. The sample size cap bounds the result size."""
    toxic_rate = examples.selectExpr(
        "(count_if(label = 1) + 1) / (count(1) + 2)"
    ).first()[0]
    counts = (
        batches.map_slices(
            examples, _count_features, "feature string, toxic bigint, clean bigint"
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            f"toxic > 1 AND toxic > {training.min_odds_ratio * toxic_rate / (1 - toxic_rate)} * clean"
        )
    )
    log_likelihood_ratio = f"""toxic * ln(toxic / ({toxic_rate} * (toxic + clean)))
        + clean * ln(greatest(clean, 1) / ({1 - toxic_rate} * (toxic + clean)))"""
    return (
        counts.filter(expr(log_likelihood_ratio) >= training.min_evidence)
        .toArrow()["feature"]
        .combine_chunks()
        .sort()
    )


def _counterfactual_deltas(
    examples: DataFrame, features: pa.Array, training: TrainingConfig
) -> _SparseMatrix:
    """Return the feature differences between labelled sentences and their identity-swapped copies, one row per pair."""
    identity_pattern = (
        "|".join(
            re.escape(term) for category in training.identity_terms for term in category
        )
        or "(?!)"
    )
    sentences = examples.selectExpr(
        "label", r"explode(split(text, r'[.!?\n]')) AS sentence"
    )
    sentences = stage(
        sentences.filter(lower("sentence").rlike(rf"\b(?:{identity_pattern})\b"))
    )
    sample = balanced_sample(
        sentences,
        class_sizes(sentences),
        "sentence",
        training.max_rows // _SWAPS_PER_SENTENCE,
    )

    def featurise_pairs(batch: pa.RecordBatch) -> batches.Columns:
        sentence_seeds = [
            (sentence, seed)
            for sentence in batch["sentence"].to_pylist()
            for seed in range(_SWAPS_PER_SENTENCE)
        ]
        swapped = [
            swap_identities(sentence, training.identity_terms, seed)
            for sentence, seed in sentence_seeds
        ]
        return [
            _featurise(pa.array(texts), features)
            for texts in ([sentence for sentence, _ in sentence_seeds], swapped)
        ]

    pairs = batches.map_slices(
        sample,
        featurise_pairs,
        f"original array<{_FEATURES}>, swapped array<{_FEATURES}>",
    )
    negated_sql = "transform(flatten(swapped), entry -> struct(entry.feature, -entry.value AS value))"
    deltas = pairs.selectExpr(f"flatten(original) || {negated_sql}")
    return _SparseMatrix.of(deltas.toArrow().column(0))


def _compute_gradient(
    texts: _PassageFeatures,
    labels: np.ndarray,
    importance: np.ndarray,
    changes: _SparseMatrix,
    training: TrainingConfig,
    at: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of the log loss plus the L1 and pairing penalties. `at` holds the weights, then the bias."""
    weights, bias = at[:-1], at[-1]
    top_passage, max_scores = texts.worst(weights)
    errors = np.zeros(texts.features.n_rows)
    errors[top_passage] = importance * (_sigmoid(max_scores + bias) - labels)
    weight_gradient = (
        texts.features.transposed_times(errors, len(weights)) + training.sparsity
    )
    pairing_scale = 2 * training.pairing * importance.sum() / max(changes.n_rows, 1)
    weight_gradient += pairing_scale * changes.transposed_times(
        changes.times(weights), len(weights)
    )
    # An empty, non-toxic pseudo-example keeps the bias finite and makes it negative when there is no training data.
    return np.append(weight_gradient, errors.sum() + _sigmoid(bias))


def _minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray], n_features: int, n_steps: int
) -> tuple[np.ndarray, float]:
    """Run full-batch projected Adam. Only the last parameter, the bias, may be negative."""
    parameters, first_moment, second_moment = np.zeros((3, n_features + 1))
    for step in range(1, n_steps + 1):
        gradient = gradient_fn(parameters)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        parameters -= (
            0.3 * (1 - step / n_steps) * first_moment / (np.sqrt(second_moment) + 1e-3)
        )
        parameters[:-1] = parameters[:-1].clip(0)
    return parameters[:-1], float(parameters[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
