"""Score texts by their code length under context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each *decision*, identified by the byte's earlier bits,
has a tree of contexts of up to `depth` preceding bytes. A node counts the zeros and ones that followed its
context. Its weighted probability is the mean of its Krichevsky-Trofimov (KT) estimate and the product over
its children, so the root is a mixture of all prunings of the tree. The model is one node table per depth,
aggregated over all training texts. It grows with the training data and is never collected to one machine.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, log

from kinwalk.llm import batches
from kinwalk.llm.term_sums import TermKind, count_terms, sum_over_terms
from kinwalk.sources.scratch import materialize_and_clean_up, stage

# This byte never occurs in valid UTF-8. It pads the initial context and marks the end of a text.
BOUNDARY = 0xFF
MAX_DEPTH = 6
WORDS = TermKind(
    "words", "string", partial(batches.split_words, separators=batches.SPACES)
)


class ContextTree:
    """Weighted context trees built from `byte_grams` counts with columns `(term, n_training)`.

    `levels[d]` has one row per node at depth `d`. The `node` id packs the context, oldest byte first, followed
    by one byte for the decision. Dropping the most significant byte therefore gives the parent's id.
    """

    def __init__(self, counts: DataFrame, depth: int):
        children = _explode_bit_decisions(counts.filter("n_training > 0")).selectExpr(
            "node",
            "(1 - bit) * n_training AS zeros",
            "bit * n_training AS ones",
            "double(NULL) AS log_weighted",
        )
        self.levels: list[DataFrame] = []
        for level in range(depth, -1, -1):
            nodes = children.groupBy(expr(f"{_ancestor_sql(level)} AS node")).agg(
                expr("sum(zeros) AS zeros"),
                expr("sum(ones) AS ones"),
                expr("sum(log_weighted) AS log_split"),
            )
            children = stage(_add_weighted_probability(nodes))
            self.levels.insert(0, children)

    def training_bits(self) -> float:
        """Return the code length of the training texts, in bits, under sequential adaptive coding."""
        return -(
            self.levels[0].agg(F.sum("log_weighted")).first()[0] or 0.0
        ) / math.log(2)

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Add `value`, the log10 probability of each n-gram's last byte given the preceding bytes.

        `ngrams` must be unique by `term`. From the deepest context to the empty one, each node interpolates
        between its KT estimate and its child's prediction, using the KT term's share of its weighted
        probability. An unseen context predicts 0.5.
        """
        bits = _explode_bit_decisions(ngrams).withColumn("chance", lit(0.5))
        for level, nodes in reversed(list(enumerate(self.levels))):
            nodes = nodes.selectExpr("node AS ancestor", "zeros", "ones", "own_share")
            # Depths 0 and 1 are small enough to broadcast: at most 255 and 65,280 nodes.
            nodes = broadcast(nodes) if level <= 1 else nodes
            kt_sql = "(if(bit = 1, ones, zeros) + 0.5D) / (zeros + ones + 1)"
            bits = bits.join(
                nodes, expr(f"ancestor = {_ancestor_sql(level)}"), "left"
            ).selectExpr(
                *ngrams.columns,
                "node",
                "bit",
                f"coalesce(chance + own_share * ({kt_sql} - chance), chance) AS chance",
            )
        return bits.groupBy(*ngrams.columns).agg(expr("sum(log10(chance)) AS value"))


def byte_grams(depth: int) -> TermKind:
    """Define byte n-grams that pack each byte and its `depth` preceding bytes into one integer.

    A-Z is lowercased, and the end-of-text marker counts as a final byte.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")
    return TermKind("grams", "bigint", partial(_extract_byte_grams, depth))


def score_texts(docs: DataFrame, training: Column, depth: int = 3) -> DataFrame:
    """Train on the rows where `training` is true and score every row of `docs`, returning these columns:

    - `doc_id` and `held_out`, which is true when `training` is false or null.
    - `score`: the log10 probability of the text and its end marker under the context tree.
    - `bits_per_byte`: the corresponding code length per byte, counting the end marker as a byte.
    - A baseline over tokens (the words plus one end marker): `n_tokens`, `n_known` (seen in training),
      `train_tokens`, and `base_score`, the log10 probability under a unigram model with add-one smoothing.

    Null text is treated as empty. Duplicate rows are counted and scored once per occurrence, regardless
    of id. With no training rows, every byte costs eight bits and `base_score` is 0.
    """
    texts = docs.select(
        expr("bigint(doc_id) AS doc_id"),
        expr("coalesce(string(text), '') AS text"),
        coalesce(training, lit(False)).alias("training"),
    )
    return materialize_and_clean_up(lambda: _compute_scores(texts, depth))


def _compute_scores(texts: DataFrame, depth: int) -> DataFrame:
    ngrams = byte_grams(depth)
    ngram_counts = count_terms(texts, ngrams)
    word_counts = count_terms(texts, WORDS)
    log_probs = materialize_and_clean_up(
        lambda: ContextTree(ngram_counts, depth).log_probabilities(ngram_counts)
    )
    sums = sum_over_terms(
        texts,
        {
            ngrams: log_probs,
            WORDS: word_counts.selectExpr("*", "log10(n_training + 1) AS value"),
        },
    )

    n_eos = texts.filter("training").count()
    n_words, n_distinct = word_counts.selectExpr(
        "coalesce(sum(n_training), 0)", "count_if(n_training > 0)"
    ).first()
    n_tokens = n_words + n_eos
    eos_known = int(n_eos > 0)
    return sums.selectExpr(
        "doc_id",
        "NOT training AS held_out",
        "words.n_terms + 1 AS n_tokens",
        f"words.n_known + {eos_known} AS n_known",
        f"{n_tokens}L AS train_tokens",
        f"words.total + log10({n_eos + 1}) - n_tokens * log10({n_tokens + n_distinct + eos_known + 1}) AS base_score",
        "grams.total AS score",
        "-grams.total / log10(2) / grams.n_terms AS bits_per_byte",
    )


def _extract_byte_grams(depth: int, texts: pa.Array) -> batches.Terms:
    data, offsets = batches.flatten_text_bytes(pc.ascii_lower(texts))
    symbols = np.concatenate(
        [np.zeros(7, np.uint8), np.insert(data, offsets[1:], BOUNDARY)]
    )
    offsets = offsets + np.arange(len(offsets))
    ngram_mask = (1 << 8 * (depth + 1)) - 1
    ngrams = np.ndarray(offsets[-1], ">i8", symbols, strides=(1,)) & ngram_mask
    for pos in range(depth):
        # Pad the initial context so that it does not include bytes from the previous text.
        ngrams[offsets[:-1][np.diff(offsets) > pos] + pos] |= (
            ngram_mask >> 8 * (pos + 1) << 8 * (pos + 1)
        )
    return batches.Terms(pa.array(ngrams), offsets)


def _explode_bit_decisions(ngrams: DataFrame) -> DataFrame:
    """Explode each n-gram into eight rows: one per `bit` of its last byte, with the deepest `node` that predicts it."""
    return ngrams.selectExpr("*", "explode(sequence(0, 7)) AS place").selectExpr(
        *ngrams.columns,
        "(term & ~255L) | shiftright(term & 255 | 256, 8 - place) AS node",
        "shiftright(term, 7 - place) & 1 AS bit",
    )


def _ancestor_sql(level: int) -> str:
    return f"node & {(1 << 8 * (level + 1)) - 1}L"


def _add_weighted_probability(nodes: DataFrame) -> DataFrame:
    """Mix each node's KT estimate with its children's joint probability (`log_split`, which is null for leaves)."""
    zeros, ones = col("zeros"), col("ones")
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )
    log_sum = "greatest(log_own, log_split) + log1p(exp(-abs(log_own - log_split)))"
    return nodes.withColumn("log_own", log_kt).selectExpr(
        "node",
        "zeros",
        "ones",
        f"coalesce({log_sum} - ln(2), log_own) AS log_weighted",
        "coalesce(1 / (1 + exp(log_split - log_own)), 1) AS own_share",
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at x + 8 to keep the error below 1e-11 for all x > 0."""
    z = x + 8
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * z * z)) / (z * z)) / (z * z)
    ) / z
    rising_factorial = math.prod(x + step for step in range(8))
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
