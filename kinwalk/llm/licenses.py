"""Detect licence notices with an exact set-similarity join of text blocks and templates (Xiao et al., 2008).

A block matches a template if it contains a given fraction of the template's distinct words. Words are
sorted by ascending corpus frequency, and three filters prune pairs that cannot match:

- prefix: the block must contain one of the template's rarest words, since only a limited number may be missing;
- length: the block must contain enough words from the template vocabulary;
- position: enough words must remain in both sets after their first shared word.

The remaining candidates are verified. Templates are shipped to the tasks, so the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinwalk.llm import batches

MAX_TEMPLATE_WORDS = 1_000_000
_WORDS_AT_ONCE = 1 << 20
_MATCH_SCHEMA = "template int, label string, first_word bigint, last_word bigint, containment double, places array<bigint>"


class Template(NamedTuple):
    """A licence notice to search for. If `verbatim` is set, its words must appear as an exact phrase."""

    label: str
    text: str
    threshold: float = 0.9
    verbatim: bool = False


# Additional licence names and SPDX identifiers.
_GPL_NOTICE_FRAGMENT = "General Public License as published by the Free Software Foundation, either version"
_LICENSE_IDENTIFIERS = {
    "mit": ("SPDX-License-Identifier: MIT",),
    "apache-2": ("SPDX-License-Identifier: Apache-2.0",),
    "bsd": ("BSD-2-Clause", "BSD-3-Clause"),
    "gpl-2": (
        "GNU General Public License, version 2",
        f"GNU {_GPL_NOTICE_FRAGMENT} 2",
        "GPL-2.0",
    ),
    "gpl-3": (
        "GNU General Public License, version 3",
        f"GNU {_GPL_NOTICE_FRAGMENT} 3",
        "GPL-3.0",
    ),
    "lgpl": ("GNU Lesser General Public License", "LGPL-2.1", "LGPL-3.0"),
    "agpl": ("GNU Affero General Public License", "AGPL-3.0"),
    "mpl-2": ("MPL-2.0",),
    "cc-by": (
        "Creative Commons Attribution 3.0",
        "Creative Commons Attribution 4.0",
        "CC BY 3.0",
        "CC BY 4.0",
    ),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial",),
    "cc-by-sa": ("Creative Commons Attribution-ShareAlike", "CC BY-SA"),
    "all-rights-reserved": ("All rights reserved",),
}

# Licence names and the standard wording of common notices. Names are so short that matching on their word sets
# would give false positives, so they must match verbatim.
BASE_PHRASES = (
    Template("mit", "under the MIT License", verbatim=True),
    Template("apache-2", "Apache License, Version 2", verbatim=True),
    Template("cc-by-nc", "CC BY-NC", verbatim=True),
)
TEMPLATES = (
    *BASE_PHRASES,
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
        " and associated documentation files, to deal in the Software without restriction",
    ),
    Template(
        "apache-2",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance"
        " with the License",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    *(
        Template(label, name, verbatim=True)
        for label, names in _LICENSE_IDENTIFIERS.items()
        for name in names
    ),
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return `(doc_id, n_words, matches)` for each row of `docs`, listing every block that matches a template.

    Text is tokenized on ASCII whitespace, control characters and punctuation, and A-Z is lowercased.
    A template's *stride* is its word count rounded up to a power of two. Blocks start at every stride
    and span two strides, so any passage of the template's length fits entirely within one block.

    Each match has the `template` index and `label`, the block's zero-based `first_word` and `last_word`,
    the `containment`, and `places`: the start positions of verbatim matches in the block's first stride.
    Null text has no words or matches, and text length is unlimited. IDs may be null or duplicated; each row
    is scanned independently. Empty input returns an empty DataFrame.
    """
    texts = batches.select_texts(docs)
    words, offsets = _words(
        pa.array([template.text for template in templates], pa.string())
    )
    if not np.diff(offsets).all() or not 0 < len(words) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"every template needs a word, and all together from 1 to {MAX_TEMPLATE_WORDS}"
        )
    if not all(0 < template.threshold <= 1 for template in templates):
        raise ValueError("a threshold must be above 0 and at most 1")

    vocabulary = _sort_words_by_frequency(texts, words.unique())
    ranks = pc.index_in(words, vocabulary).to_numpy()
    by_stride = {}
    for template_id, (start, end) in enumerate(pairwise(offsets)):
        by_stride.setdefault(1 << int(end - start - 1).bit_length(), {})[
            template_id
        ] = ranks[start:end]
    joins = [
        _BlockJoin(stride, template_ranks, templates)
        for stride, template_ranks in by_stride.items()
    ]
    schema = f"doc_id bigint, n_words bigint, matches array<struct<{_MATCH_SCHEMA}>>"
    return batches.map_slices(texts, partial(_scan_batch, vocabulary, joins), schema)


def _words(texts: pa.Array) -> batches.Terms:
    return batches.split_words(texts, batches.SPACES_AND_PUNCTUATION)


def _sort_words_by_frequency(texts: DataFrame, vocabulary: pa.Array) -> pa.Array:
    """Sort the template vocabulary by ascending corpus frequency. Other words cannot contribute to an overlap."""

    def count_words(batch: pa.RecordBatch) -> batches.Columns:
        return (
            pc.index_in(_words(batch["text"]).values, vocabulary)
            .drop_null()
            .value_counts()
            .flatten()
        )

    counts = (
        batches.map_slices(texts.select("text"), count_words, "word int, n bigint")
        .groupBy("word")
        .agg(F.sum("n"))
    )
    frequency = dict(counts.collect())
    return vocabulary.take(
        sorted(range(len(vocabulary)), key=lambda word_id: frequency.get(word_id, 0))
    )


class _BlockJoin:
    """Join text blocks with the templates of one stride. Sets are stored as sorted `set_id << 32 | word_rank` keys."""

    def __init__(
        self,
        stride: int,
        template_ranks: dict[int, np.ndarray],
        templates: Sequence[Template],
    ):
        self._stride = stride
        self._numbers = np.array(list(template_ranks), np.int32)
        selected = [templates[i] for i in template_ranks]
        word_sets = [np.unique(ranks) for ranks in template_ranks.values()]
        self._labels = pa.array([t.label for t in selected])
        self._verbatim = np.array([t.verbatim for t in selected])
        self._words = np.concatenate(list(template_ranks.values()))
        self._lengths = np.array(list(map(len, template_ranks.values())))
        self._ranks = np.concatenate(word_sets)
        self._sizes = np.array(list(map(len, word_sets)))
        thresholds = [1 if t.verbatim else Fraction(str(t.threshold)) for t in selected]
        self._needed = np.array(
            [
                math.ceil(threshold * len(ranks))
                for threshold, ranks in zip(thresholds, word_sets)
            ]
        )

        starts = batches.lengths_to_offsets(self._sizes)[:-1]
        template, entry = batches.expand_ranges(starts, self._sizes - self._needed + 1)
        order = np.argsort(self._ranks[entry], kind="stable")
        self._prefixes = (
            self._ranks[entry][order],
            template[order],
            (entry - starts[template])[order],
        )

    def matches(
        self, ranks: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, pa.StructArray]:
        """Return text indices and their matches. `ranks` holds each word's rank, or -1 if it is out of vocabulary."""
        block_offsets = batches.lengths_to_offsets(-(-np.diff(offsets) // self._stride))
        keys = self._block_sets(ranks, offsets, block_offsets)
        block, template = self._candidates(keys)
        overlap = self._overlaps(keys, block, template)
        block, template, overlap = np.stack([block, template, overlap])[
            :, overlap >= self._needed[template]
        ]

        text_idx = np.searchsorted(block_offsets, block, "right") - 1
        first_word = (block - block_offsets[text_idx]) * self._stride
        n_remaining = np.diff(offsets)[text_idx] - first_word
        n_starts = np.clip(
            n_remaining - self._lengths[template] + 1, 0, self._stride
        ) * (overlap == self._sizes[template])
        match_idx, start = self._in_a_row(
            ranks,
            template,
            *batches.expand_ranges(offsets[text_idx] + first_word, n_starts),
        )
        position_offsets = np.searchsorted(match_idx, np.arange(len(block) + 1))
        results = pa.StructArray.from_arrays(
            [
                self._numbers[template],
                self._labels.take(template),
                first_word,
                first_word + np.minimum(n_remaining, 2 * self._stride) - 1,
                overlap / self._sizes[template],
                batches.to_list_array(
                    position_offsets, start - offsets[text_idx[match_idx]]
                ),
            ],
            ["template", "label", "first_word", "last_word", "containment", "places"],
        )
        is_valid = ~self._verbatim[template] | (np.diff(position_offsets) > 0)
        return text_idx[is_valid], results.filter(is_valid)

    def _block_sets(
        self, ranks: np.ndarray, offsets: np.ndarray, block_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the word sets of blocks that contain at least one word from a template prefix."""
        positions = np.flatnonzero(ranks >= 0)
        text_idx = batches.offsets_to_run_ids(np.searchsorted(positions, offsets))
        stride_idx = (positions - offsets[text_idx]) // self._stride
        keys = block_offsets[text_idx] + stride_idx << 32 | ranks[positions]
        keys = np.concatenate([keys, keys[stride_idx > 0] - (1 << 32)])
        has_prefix_word = np.zeros(block_offsets[-1], bool)
        has_prefix_word[
            keys[np.isin(keys & 0xFFFFFFFF, self._prefixes[0], kind="table")] >> 32
        ] = True
        return batches.distinct(keys[has_prefix_word[keys >> 32]])

    def _candidates(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefix_rank, prefix_template, prefix_position = self._prefixes
        low, high = (
            np.searchsorted(prefix_rank, keys & 0xFFFFFFFF, side)
            for side in ("left", "right")
        )
        key_idx, entry = batches.expand_ranges(low, high - low)
        _, rarest = np.unique(
            keys[key_idx] >> 32 << 32 | prefix_template[entry], return_index=True
        )
        key_idx, entry = key_idx[rarest], entry[rarest]

        block = keys[key_idx] >> 32
        template = prefix_template[entry]
        start, end = np.searchsorted(keys, [block << 32, block + 1 << 32])
        length_mask = end - start >= self._needed[template]
        position_mask = (
            np.minimum(end - key_idx, self._sizes[template] - prefix_position[entry])
            >= self._needed[template]
        )
        return block[length_mask & position_mask], template[length_mask & position_mask]

    def _overlaps(
        self, keys: np.ndarray, block: np.ndarray, template: np.ndarray
    ) -> np.ndarray:
        overlap = np.zeros(len(block), np.int64)
        for chunk in batches.slice_by_cost(self._sizes[template], _WORDS_AT_ONCE):
            pair_idx, entry = batches.expand_ranges(
                batches.lengths_to_offsets(self._sizes)[template[chunk]],
                self._sizes[template[chunk]],
            )
            probe_keys = block[chunk][pair_idx] << 32 | self._ranks[entry]
            overlap[chunk] = np.bincount(
                pair_idx,
                keys.take(np.searchsorted(keys, probe_keys), mode="clip") == probe_keys,
            )
        return overlap

    def _in_a_row(
        self,
        ranks: np.ndarray,
        template: np.ndarray,
        match_idx: np.ndarray,
        start: np.ndarray,
    ) -> tuple:
        """Filter candidate start positions to those where the match's template appears verbatim."""
        word_offsets = batches.lengths_to_offsets(self._lengths)
        for word_idx in range(self._lengths.max()):
            step = np.minimum(word_idx, self._lengths[template[match_idx]] - 1)
            is_equal = (
                ranks[start + step]
                == self._words[word_offsets[template[match_idx]] + step]
            )
            match_idx = match_idx[is_equal]
            start = start[is_equal]
        return match_idx, start


def _scan_batch(
    vocabulary: pa.Array, joins: list[_BlockJoin], batch: pa.RecordBatch
) -> batches.Columns:
    words, offsets = _words(batch["text"])
    ranks = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
    text_idx, matches = zip(*(join.matches(ranks, offsets) for join in joins))
    text_idx = np.concatenate(text_idx)
    sorted_matches = pa.concat_arrays(matches).take(np.argsort(text_idx, kind="stable"))
    n_matches = np.bincount(text_idx, minlength=batch.num_rows)
    return (
        batch["doc_id"],
        np.diff(offsets),
        batches.to_list_array(batches.lengths_to_offsets(n_matches), sorted_matches),
    )
