"""Group near-duplicate documents using SetSketch LSH banding, likelihood estimation and exact verification.

Only connectivity is needed, so a group of duplicates is never expanded into all of its pairs:

1. Documents with identical word sequences are linked directly and reduced to one representative.
2. Each document is compared with the pivot (smallest ID) of each of its buckets. This connects most of a group.
3. If a bucket still contains several groups, the members outside its largest group are compared with
   all other members. Buckets with the same pivot and largest group share tiles, so a large
   group is shuffled a few times rather than once per band.
4. If there are many such members, as with pages that share a template, an exact prefix filter on the rarest shingles
   selects the pairs instead. Every pair that shares a bucket is thus connected, compared or provably below threshold.

Steps 2 to 4 run in tiles of bounded size, in two passes each: first on sketches, then on the texts of candidate pairs.
A document may have several texts. Each is identified by its hash, `version`, so a tile row joins to just one text.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from kinwalk.llm import batches
from kinwalk.llm.prefix_filter import PrefixJoin
from kinwalk.llm.set_sketch import REGISTER_DTYPE, SetSketch
from kinwalk.operators.connectivity import connected_components
from kinwalk.operators.skew import salted_join_totals, get_task_count, top_n_per_group
from kinwalk.sources.scratch import StagedTable, materialize_and_clean_up, stage

# Target weight for one side of a tile. A document's weight is its shingle count plus a constant, which
# bounds both the amount of text and the number of pairs in a tile.
TILE_WEIGHT = 200_000
_WEIGHT = "n_shingles + 256"
# A bucket is dense if it has more than this many documents outside its largest group by weight.
FEW_OUTSIDERS = 128
_PAIRS_AT_ONCE = 16_384
_DOCUMENTS_PER_TASK = 5_000
# The low bits of a bucket ID store its band index.
_BAND_BITS = 10
_TEXT = ["doc_id", "version"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: two texts match if their word shingle sets have Jaccard similarity >= `threshold`.

    Text is tokenized on ASCII whitespace, and A-Z is lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. LSH banding misses a pair exactly at the threshold with probability at most
    `miss_chance`, and misses more similar pairs far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-5
    sketch: SetSketch = SetSketch()

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )
        if self.n_bands > 1 << _BAND_BITS:
            raise ValueError(f"{self.n_bands} bands are more than {1 << _BAND_BITS}")

    @property
    def band_width(self) -> int:
        return self.sketch.band_width(self.threshold, self.miss_chance)

    @property
    def n_bands(self) -> int:
        return self.sketch.n_registers // self.band_width


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept)` for each row of `docs`.

    `component_id` is the smallest ID in a connected component of near duplicates, and that document is
    marked `kept`. Rows with null text, no words or a null ID are never linked and are
    kept. Rows that share an ID count as one document, linked through any of their texts. Empty input returns
    an empty DataFrame. Very long texts are compared in full, as arrays of integer-encoded shingles.
    """
    return materialize_and_clean_up(
        lambda: _build_duplicate_groups(batches.select_texts(docs), likeness)
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    versions: DataFrame | None = None,
) -> DataFrame:
    """Remove near duplicates from `docs`, preserving all columns. Rows that share an ID are deduplicated to one.

    `versions(doc_id, text)` may supply additional texts, such as earlier revisions, that also link these documents.
    """
    texts = batches.select_texts(docs)
    groups = near_duplicate_groups(
        texts if versions is None else texts.union(batches.select_texts(versions)),
        likeness,
    )
    keep_flags = (
        groups.filter("NOT kept")
        .selectExpr("doc_id", "kept")
        .union(texts.selectExpr("doc_id", "true"))
    )
    flags_by_id = (
        keep_flags.dropna()
        .groupBy("doc_id")
        .agg(expr("bool_and(kept) AS kept"), expr("count(1) AS n_marks"))
    )
    duplicate_ids = StagedTable(
        flags_by_id.filter("n_marks > 1").drop("n_marks"), n_repeated="count_if(kept)"
    )
    unique_docs = docs.join(duplicate_ids.lookup(), "doc_id", "left_anti").select(
        *map(docs.__getitem__, range(len(docs.columns)))
    )
    if not duplicate_ids.measures["n_repeated"]:
        return unique_docs
    repeated_docs = docs.selectExpr("doc_id", "struct(*) AS row").join(
        duplicate_ids.rows.filter("kept"), "doc_id", "left_semi"
    )
    return unique_docs.union(
        top_n_per_group(
            repeated_docs, ["doc_id"], "row.text NULLS LAST, to_json(row)", 1
        ).select("row.*")
    )


def _build_duplicate_groups(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    schema = "doc_id bigint, version bigint, n_shingles bigint, digest binary, registers binary"
    texts = texts.withColumn("version", xxhash64("text"))
    sketches = StagedTable(
        batches.map_slices(texts, partial(_sketch_batch, likeness), schema)
    )
    # Limit the task count to avoid the overhead of starting workers and writing small files.
    n_tasks = get_task_count(texts, sketches.count, _DOCUMENTS_PER_TASK)
    valid_sketches = sketches.rows.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = stage(
        valid_sketches.groupBy("digest", "n_shingles", "registers")
        .agg(
            expr("min(doc_id) AS doc_id"),
            expr("min_by(version, doc_id) AS version"),
            expr("count(1) AS n_members"),
        )
        .coalesce(n_tasks)
    )
    exact_groups = representatives.filter("n_members > 1").selectExpr(
        "digest", "doc_id AS a", "n_members"
    )
    exact_edges = salted_join_totals(
        valid_sketches.selectExpr("digest", "doc_id AS b"), exact_groups, "digest", "b"
    ).select("a", "b")
    near_edges = _find_near_duplicate_edges(
        representatives.select(*_TEXT, "n_shingles", "registers"),
        texts,
        likeness,
        n_tasks,
    )

    leaders = connected_components(exact_edges.union(near_edges)).toDF(
        "doc_id", "leader"
    )
    min_ids = leaders.groupBy("leader").agg(
        expr("min(doc_id) AS first_id"), expr("count(1) AS n_members")
    )
    return (
        sketches.rows.join(
            salted_join_totals(leaders, min_ids.coalesce(n_tasks), "leader", "doc_id"),
            "doc_id",
            "left",
        )
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(first_id, doc_id) AS component_id"
        )
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )


def _find_near_duplicate_edges(
    sketches: DataFrame, texts: DataFrame, likeness: SimilarityConfig, n_tasks: int
) -> DataFrame:
    """Return enough verified edges `(a, b)` to form the same components as verifying every candidate pair."""
    members = _find_candidate_buckets(sketches, likeness, n_tasks)
    pivot_pairs = StagedTable(
        members.select("pivot", *_TEXT, "n_shingles").distinct().coalesce(n_tasks)
    )
    candidate_keys = pivot_pairs.lookup().select(_TEXT)
    sketches = StagedTable(sketches.join(candidate_keys, _TEXT, "left_semi")).lookup()
    texts = stage(
        texts.join(candidate_keys, _TEXT, "left_semi").distinct().coalesce(n_tasks)
    )

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        schema = "tile string, doc_id bigint, version bigint, label bigint, partners array<bigint>"
        with_sketches = tiles.join(sketches, _TEXT)
        candidates = batches.map_groups(
            with_sketches,
            "tile",
            partial(_filter_candidates, likeness),
            schema,
            n_tasks,
        )
        with_texts = candidates.join(texts, _TEXT).withColumn(
            "text", expr("binary(text)")
        )
        return batches.map_groups(
            with_texts,
            "tile",
            partial(_verify_candidates, likeness),
            "a bigint, b bigint",
            n_tasks,
        )

    pivot_edges = stage(verify_tiles(_build_pivot_tiles(pivot_pairs.rows, n_tasks)))
    remaining_tiles = _remaining_tiles(
        members, connected_components(pivot_edges), texts, likeness, n_tasks
    )
    return reduce(DataFrame.union, map(verify_tiles, remaining_tiles), pivot_edges)


def _find_candidate_buckets(
    sketches: DataFrame, likeness: SimilarityConfig, n_tasks: int
) -> DataFrame:
    """Return `(bucket, doc_id, version, n_shingles, pivot, n_members)` for multi-ID buckets; `pivot` is the min ID."""
    band_bytes = likeness.band_width * REGISTER_DTYPE.itemsize
    entries = sketches.selectExpr(
        "*", f"explode(sequence(0, {likeness.n_bands - 1})) AS band"
    ).selectExpr(
        f"shiftleft(xxhash64(substring(registers, band * {band_bytes} + 1, {band_bytes})), {_BAND_BITS}) | band AS bucket",
        *_TEXT,
        "n_shingles",
    )
    buckets = entries.groupBy("bucket").agg(
        expr("min(doc_id) AS pivot"),
        expr("max(doc_id) AS last_id"),
        expr("count(1) AS n_members"),
    )
    shared_buckets = buckets.filter("pivot < last_id").drop("last_id")
    return stage(
        salted_join_totals(
            entries, shared_buckets.coalesce(n_tasks), "bucket", "doc_id"
        )
    )


def _build_pivot_tiles(pivot_pairs: DataFrame, n_tasks: int) -> DataFrame:
    """Build tiles that compare each document with the pivots of its buckets, once per pivot."""
    tile_counts = pivot_pairs.groupBy("pivot").agg(
        expr(f"ceil(sum({_WEIGHT}) / {TILE_WEIGHT}) AS n_down"),
        expr("count(1) AS n_members"),
    )
    tile_row_expr = "explode(if(doc_id = pivot, sequence(0L, n_down - 1), array(pmod(xxhash64(doc_id), n_down)))) AS down"
    assignments = salted_join_totals(
        pivot_pairs, tile_counts.coalesce(n_tasks), "pivot", "doc_id"
    ).selectExpr("*", tile_row_expr)
    return assignments.selectExpr(
        "concat_ws(' ', pivot, down) AS tile",
        *_TEXT,
        "doc_id AS label",
        "doc_id <> pivot AS asks",
        "doc_id = pivot AS central",
        "array(-1L) AS bands",
    )


def _remaining_tiles(
    members: DataFrame,
    leaders: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    n_tasks: int,
) -> list[DataFrame]:
    """Build tiles for pairs unresolved by the pivot pass. Dense buckets use a prefix join if it yields fewer pairs."""
    labelled = stage(
        members.filter("doc_id <> pivot AND n_members > 2")
        .join(leaders.toDF("doc_id", "leader"), "doc_id", "left")
        .selectExpr(
            "bucket", "pivot", *_TEXT, "n_shingles", "coalesce(leader, doc_id) AS label"
        )
    )
    is_dense = f"n_outsiders > {FEW_OUTSIDERS}"
    bucket_stats = StagedTable(
        _summarize_multi_group_buckets(labelled).coalesce(n_tasks),
        n_pairs=f"sum(if({is_dense}, 1D * n_outsiders * n_members, 0))",
    )
    if bucket_stats.measures["n_pairs"]:
        dense_members = salted_join_totals(
            labelled, bucket_stats.rows.filter(is_dense), "bucket", "doc_id"
        ).select(*_TEXT, "label")
        prefix_join = PrefixJoin(
            _shingle_rows(
                texts.join(dense_members.distinct(), _TEXT), likeness, n_tasks
            ),
            likeness.threshold,
        )
        if prefix_join.n_rows < bucket_stats.measures["n_pairs"]:
            endpoints_expr = "stack(2, a, version_a, size_a, b, version_b, size_b) AS (doc_id, version, n_shingles)"
            pivot_pairs = stage(
                prefix_join.candidates()
                .selectExpr("a AS pivot", endpoints_expr)
                .distinct()
            )
            sparse_buckets = bucket_stats.rows.filter(f"NOT {is_dense}")
            return [
                _build_cross_group_tiles(labelled, sparse_buckets, n_tasks),
                _build_pivot_tiles(pivot_pairs, n_tasks),
            ]
    return [_build_cross_group_tiles(labelled, bucket_stats.rows, n_tasks)]


def _shingle_rows(
    texts: DataFrame, likeness: SimilarityConfig, n_tasks: int
) -> DataFrame:
    """Explode `texts(doc_id, version, text, label)` into one row per distinct shingle, as input for `PrefixJoin`."""

    def shingle_batch(batch: pa.RecordBatch) -> batches.Columns:
        shingles, offsets = _hash_shingle_sets(
            batches.split_words(batch["text"], batches.SPACES), likeness.shingle_words
        )
        shingle_lists = batches.to_list_array(offsets, shingles.view(np.int64))
        return (
            batch["doc_id"],
            batch["version"],
            batch["label"],
            np.diff(offsets),
            shingle_lists,
        )

    versions = texts.repartition(n_tasks, *_TEXT)
    schema = "doc_id bigint, version bigint, label bigint, size bigint, shingles array<bigint>"
    shingle_sets = stage(batches.map_slices(versions, shingle_batch, schema))
    return shingle_sets.selectExpr(
        "* EXCEPT (shingles)", "explode(shingles) AS element"
    )


def _summarize_multi_group_buckets(labelled: DataFrame) -> DataFrame:
    """Return each multi-group bucket's largest group by weight and the number of members outside that group."""
    return (
        labelled.groupBy("bucket", "label")
        .agg(expr(f"sum({_WEIGHT}) AS weight"), expr("count(1) AS n"))
        .groupBy("bucket")
        .agg(
            expr("max(struct(weight, label, n)).label AS heaviest"),
            expr("sum(n) - max(struct(weight, label, n)).n AS n_outsiders"),
            expr("sum(n) AS n_members"),
        )
        .filter("n_outsiders > 0")
    )


def _build_cross_group_tiles(
    labelled: DataFrame, bucket_stats: DataFrame, n_tasks: int
) -> DataFrame:
    """Build tiles that compare documents outside each bucket's largest group with all its non-pivot members.

    Buckets with the same pivot and largest group contain mostly the same documents. They form a `family` that shares
    one tile grid, where each document lists the `bands` of its buckets.
    """
    family_col = expr("concat_ws(' ', pivot, heaviest) AS family")
    central_col = expr("label = heaviest AS central")
    members = stage(
        salted_join_totals(labelled, bucket_stats, "bucket", "doc_id")
        .groupBy(family_col, *_TEXT, "n_shingles", "label", central_col)
        .agg(expr(f"collect_set(bucket & {(1 << _BAND_BITS) - 1}) AS bands"))
        .coalesce(n_tasks)
    )
    tile_counts = members.groupBy("family").agg(
        expr(f"ceil(sum(if(central, 0, {_WEIGHT})) / {TILE_WEIGHT}) AS n_down"),
        expr(f"ceil(sum({_WEIGHT}) / {TILE_WEIGHT}) AS n_across"),
        expr("count(1) AS n_members"),
    )
    tile_coords_expr = """concat(
        transform(sequence(0L, n_down - 1), down ->
            named_struct('down', down, 'across', pmod(xxhash64(doc_id), n_across), 'asks', false)),
        transform(if(central, array(), sequence(0L, n_across - 1)), across ->
            named_struct('down', pmod(xxhash64(doc_id), n_down), 'across', across, 'asks', true)))"""
    with_tile_counts = salted_join_totals(
        members, tile_counts.coalesce(n_tasks), "family", "doc_id"
    )
    return with_tile_counts.selectExpr("*", f"inline({tile_coords_expr})").selectExpr(
        "concat_ws(' ', family, down, across) AS tile",
        *_TEXT,
        "label",
        "asks",
        "central",
        "bands",
    )


def _shingle_spans(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Given per-text word offsets, return each shingle's start and length, plus the per-text shingle offsets."""
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    lengths = np.repeat(np.minimum(n_words, width).astype(np.int32), n_shingles)
    return (
        batches.expand_ranges(offsets[:-1], n_shingles)[1].astype(np.int32),
        lengths,
        batches.lengths_to_offsets(n_shingles),
    )


def _hash_shingle_sets(
    words: batches.Terms, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, plus the per-text offsets."""
    encoded = words.values.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    hashes = hashes[encoded.indices.to_numpy()]

    starts, lengths, offsets = _shingle_spans(words.offsets, width)
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(width):
        shingles = batches.splitmix64(
            shingles + hashes.take(starts + step, mode="clip") * (step < lengths)
        )
    shingle_sets = [
        batches.distinct(shingles[start:end]) for start, end in pairwise(offsets)
    ]
    return np.concatenate(shingle_sets), batches.lengths_to_offsets(
        np.fromiter(map(len, shingle_sets), np.int64)
    )


def _encode_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Encode each text's distinct shingles as collision-free integer IDs, without hashing."""
    words, offsets = batches.split_words(texts, batches.SPACES)
    words = words.cast(pa.binary()).dictionary_encode().indices.to_numpy() + 1
    starts, lengths, offsets = _shingle_spans(offsets, width)
    shingles, n_codes = np.zeros(len(starts), np.int64), int(words.max(initial=0)) + 1
    for step in range(width):
        if (int(shingles.max(initial=0)) + 1) * n_codes >= 1 << 63:
            _rank_in_place(shingles)
        shingles *= n_codes
        shingles += words.take(starts + step, mode="clip") * (step < lengths)
    _rank_in_place(shingles)
    return [
        batches.distinct(shingles[start:end].astype(np.int32))
        for start, end in pairwise(offsets)
    ]


def _rank_in_place(values: np.ndarray) -> None:
    order = np.argsort(values)
    sorted_values = values[order]
    values[order[:1]] = 0
    values[order[1:]] = np.cumsum(
        sorted_values[1:] != sorted_values[:-1], dtype=np.int32
    )


def _sketch_batch(likeness: SimilarityConfig, batch: pa.RecordBatch) -> batches.Columns:
    words = batches.split_words(batch["text"], batches.SPACES)
    shingles, offsets = _hash_shingle_sets(words, likeness.shingle_words)
    registers = likeness.sketch.registers(
        shingles, batches.offsets_to_run_ids(offsets), batch.num_rows
    )
    normalized_texts = pc.binary_join(
        batches.to_list_array(words.offsets, words.values), " "
    ).cast(pa.binary())
    digests = [
        hashlib.sha256(text).digest()[:16] for text in normalized_texts.to_pylist()
    ]
    return (
        batch["doc_id"],
        batch["version"],
        np.diff(offsets),
        digests,
        [row.tobytes() for row in registers],
    )


def _filter_candidates(
    likeness: SimilarityConfig, batch: pa.RecordBatch, offsets: np.ndarray
) -> batches.Columns:
    """Keep each tile's rows that are in a pair passing the sketch filter; probe rows list their `partners`."""
    registers = (
        batches.flatten_text_bytes(batch["registers"])[0]
        .view(REGISTER_DTYPE)
        .reshape(batch.num_rows, -1)
    )
    is_probe, is_central, labels, sizes = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("asks", "central", "label", "n_shingles")
    )
    width = likeness.band_width
    n_bands = likeness.n_bands
    min_estimate = likeness.sketch.least_estimate(likeness.threshold)

    def filter_pairs(a: np.ndarray, b: np.ndarray, band: np.ndarray) -> np.ndarray:
        # Evaluate each pair once: in one direction only, and only in its first matching band.
        mask = is_central[b] | (labels[b] < labels[a])
        a, b, band = a[mask], b[mask], band[mask]
        band_matches = (
            (registers[a] == registers[b])[:, : n_bands * width]
            .reshape(-1, n_bands, width)
            .all(axis=2)
        )
        mask = (band < 0) | (band_matches.argmax(axis=1) == band)
        a, b = a[mask], b[mask]
        return np.stack([a, b])[
            :,
            likeness.sketch.jaccard(registers[a], registers[b], sizes[a], sizes[b])
            >= min_estimate,
        ]

    # Expand each row to one entry per band, then join entries on (tile, band).
    row_idx = pc.list_parent_indices(batch["bands"]).to_numpy()
    band = batch["bands"].flatten().to_numpy()
    join_keys = (
        batches.offsets_to_run_ids(offsets)[row_idx].astype(np.int64) * (n_bands + 1)
        + band
    )
    probe_side = np.flatnonzero(is_probe[row_idx])
    build_side = np.flatnonzero(~is_probe[row_idx])
    build_side = build_side[np.argsort(join_keys[build_side], kind="stable")]
    starts = np.searchsorted(join_keys[build_side], join_keys[probe_side])
    counts = (
        np.searchsorted(join_keys[build_side], join_keys[probe_side], "right") - starts
    )
    pairs = [np.empty((2, 0), np.int64)]
    for chunk in batches.slice_by_cost(counts, _PAIRS_AT_ONCE):
        a, b = batches.expand_ranges(starts[chunk], counts[chunk])
        entries = probe_side[chunk][a]
        pairs.append(
            filter_pairs(row_idx[entries], row_idx[build_side[b]], band[entries])
        )
    a, b = np.concatenate(pairs, axis=1)

    rows = batches.distinct(np.concatenate([a, b]))
    partners = batches.to_list_array(
        np.append(np.searchsorted(a, rows), len(a)), batch["doc_id"].take(b)
    )
    return *(batch[name].take(rows) for name in ("tile", *_TEXT, "label")), partners


def _verify_candidates(
    likeness: SimilarityConfig, batch: pa.RecordBatch, offsets: np.ndarray
) -> batches.Columns:
    """Return candidate pairs whose exact Jaccard similarity meets the threshold, skipping already connected pairs."""
    numerator, denominator = Fraction(str(likeness.threshold)).as_integer_ratio()
    shingle_sets = _encode_shingle_sets(batch["text"], likeness.shingle_words)
    in_left = np.zeros(sum(map(len, shingle_sets)), bool)

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        in_left[left] = True
        overlap = int(np.count_nonzero(in_left[right]))
        in_left[left] = False
        return overlap * denominator >= numerator * (len(left) + len(right) - overlap)

    rows, edges = batch.select(["doc_id", "label", "partners"]), []
    for start, end in pairwise(offsets):
        edges += _iter_spanning_edges(
            rows.slice(start, end - start).to_pylist(),
            shingle_sets[start:end],
            is_similar,
        )
    return [a for a, _ in edges], [b for _, b in edges]


def _iter_spanning_edges(
    tile: list[dict], shingle_sets: list[np.ndarray], is_similar: Callable
) -> Iterator[tuple[int, int]]:
    sets_by_doc = defaultdict(list)
    for row, shingles in zip(tile, shingle_sets):
        if len(shingles):
            sets_by_doc[row["doc_id"]].append(shingles)

    labels = {row["doc_id"]: row["label"] for row in tile}
    for a, b in (
        (row["doc_id"], partner) for row in tile for partner in row["partners"]
    ):
        if labels[a] != labels[b] and any(
            is_similar(*pair) for pair in product(sets_by_doc[a], sets_by_doc[b])
        ):
            labels |= {
                doc_id: labels[a]
                for doc_id, label in labels.items()
                if label == labels[b]
            }
            yield a, b
