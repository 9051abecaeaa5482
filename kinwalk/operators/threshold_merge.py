"""Find the top-k neighbours of a few leaves in an indexed forest with the threshold algorithm (Fagin et al., 2001).

In each tree, the leaf ranges of a source's ancestors are nested, so they list its neighbours by descending
credit. Short lists are read in full and summed. For long lists only a prefix is read, and the candidates found
are looked up in all trees to get their exact weight. The weight of a leaf outside every prefix is at most the
*threshold*, the sum of the next credit of every list. The search stops once the k-th highest weight exceeds the
threshold, and otherwise extends the prefixes. A large root is therefore scanned only if it can affect the result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr

from kinwalk.functions.paths import meeting_depth_sql
from kinwalk.functions.weights import Weights
from kinwalk.operators.forest_index import ROOT, IndexedForest, LeafRange
from kinwalk.operators.skew import top_n_per_group
from kinwalk.sources.scratch import StagedTable, stage

# Reads are planned on the driver, for at most this many lists: one per source and tree.
MOST_LISTS = 1_000
FIRST_HEAD = 128
GROWTH = 8
# One lookup costs about as much as scanning this many leaves, so lists up to this many prefixes long are read in full.
LOOKUP_COST = 64

_READS = pa.schema(
    {
        "src": pa.string(),
        "src_path": pa.list_(pa.string()),
        **dict(
            zip(
                LeafRange._fields,
                (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()),
            )
        ),
    }
)


class _ListPrefix(NamedTuple):
    """The prefix to read from one list, and the maximum credit of any leaf beyond it in that tree."""

    src: str
    path: list[str]
    span: LeafRange
    next_credit: int


def collect_ids_if_few(sources: DataFrame | None, n_trees: int) -> list[str] | None:
    """Collect the ids in column `node` if there are few enough for a `ThresholdMerge`; otherwise return None."""
    max_sources = max(MOST_LISTS // max(n_trees, 1), 1)
    rows = (
        None
        if sources is None
        else sources.selectExpr("string(node) AS node").dropna().take(max_sources + 1)
    )
    return (
        [row.node for row in rows]
        if rows is not None and len(rows) <= max_sources
        else None
    )


class ThresholdMerge:
    """A top-`k` search over the leaves in `targets` (column `node`; None for all).

    The search is exact by default. A `tolerance` lowers the stopping threshold by that fraction, and every entry has
    at least `1 - tolerance` of the score at the same rank of the exact result. `n_read` counts the list entries read.
    """

    def __init__(
        self,
        forest: IndexedForest,
        weights: Weights,
        k: int,
        targets: DataFrame | None = None,
        tolerance: float = 0.0,
    ):
        self._forest = forest
        self._weights = weights
        self._k = k
        self._targets = targets
        self._enough = 1 - Fraction(str(tolerance))
        self.n_read = 0

    def partners(self, ids: Sequence[str]) -> DataFrame:
        """Return one row `(src, partners)` per id that is a leaf, with `(dst, weight, score)` entries in rank order."""
        pending = defaultdict(list)
        for row in self._forest.locate(ids):
            pending[row.leaf].append(row)

        results, spans, length = [], None, max(FIRST_HEAD, 2 * self._k)
        while long_lists := [
            row
            for rows in pending.values()
            if _max_list_length(rows) > LOOKUP_COST * length
            for row in rows
        ]:
            spans = spans or self._forest.spans(
                node for row in long_lists for node in _get_ancestors(row)
            )
            ranked, resolved_sources = self._try_heads(
                [self._head(row, length, spans) for row in long_lists]
            )
            results.append(ranked.filter(col("src").isin(resolved_sources)))
            pending = {
                src: rows
                for src, rows in pending.items()
                if src not in resolved_sources
            }
            length *= GROWTH

        full_lists = [
            _ListPrefix(row.leaf, row.path, _get_prefix_range(row, row.root_size), 0)
            for rows in pending.values()
            for row in rows
        ]
        read_plan = self._table(full_lists)
        results.append(self._rank(self._read(full_lists, read_plan), read_plan))

        partner_expr = (
            f"struct(dst, weight, {self._weights.score('weight')} AS score) AS partner"
        )
        sorted_expr = f"sort_array(collect_list(if(dst IS NULL, NULL, struct(rank, {partner_expr}))))"
        return (
            reduce(DataFrame.union, results)
            .groupBy("src")
            .agg(expr(f"{sorted_expr}.partner AS partners"))
        )

    def _head(
        self, row: Row, length: int, spans: dict[tuple, LeafRange]
    ) -> _ListPrefix:
        """Return the prefix for the highest ancestor with at most `length` leaves.

        All leaves added by the next ancestor have the same credit.
        """
        eligible_spans = [
            spans[node]
            for node in _get_ancestors(row)
            if spans[node].n_leaves <= length
        ]
        next_credit = self._weights.value(len(eligible_spans) + 1, len(row.path))
        return _ListPrefix(
            row.leaf,
            row.path,
            eligible_spans[-1] if eligible_spans else _get_prefix_range(row, 0),
            next_credit,
        )

    def _try_heads(self, prefixes: list[_ListPrefix]) -> tuple[DataFrame, list[str]]:
        """Return the prefixes' leaves ranked by exact weight, and the sources that meet the stopping condition."""
        read_plan = self._table(prefixes)
        thresholds = Counter()
        for prefix in prefixes:
            thresholds[prefix.src] += prefix.next_credit
        candidates = StagedTable(
            self._read(prefixes, read_plan).select("src", "leaf").distinct()
        )
        paths = self._forest.only(candidates.lookup().selectExpr("leaf AS node")).paths
        ranked = stage(
            self._rank(
                paths.join(candidates.lookup(), "leaf").join(
                    broadcast(read_plan), ["src", "tree"]
                ),
                read_plan,
            )
        )
        # The comparison is strict: an unread leaf exactly at the threshold could still win the tie-break on id.
        kth_rows = ranked.filter(f"rank = {self._k} AND dst IS NOT NULL").collect()
        return ranked, [
            row.src
            for row in kth_rows
            if int(row.weight) > self._enough * thresholds[row.src]
        ]

    def _read(self, prefixes: list[_ListPrefix], read_plan: DataFrame) -> DataFrame:
        self.n_read += sum(prefix.span.n_leaves for prefix in prefixes)
        entries = self._forest.pages(prefix.span for prefix in prefixes).join(
            broadcast(read_plan), ROOT
        )
        return entries.filter("pos >= first_pos AND pos < first_pos + n_leaves")

    def _rank(self, path_pairs: DataFrame, read_plan: DataFrame) -> DataFrame:
        """Aggregate per-tree pairs to `(src, dst, weight, rank)`. A list shorter than `k` ends with a null row."""
        depth_expr = meeting_depth_sql("src_path", "path", self._forest.max_depth)
        matches = path_pairs.selectExpr(
            "src", "leaf AS dst", "root_depth", f"{depth_expr} AS depth"
        ).filter("depth IS NOT NULL")
        if not self._weights.scoring.pairs_with_self:
            matches = matches.filter("src <> dst")
        pairs = matches.groupBy("src", "dst").agg(
            expr(f"sum({self._weights.credit('depth', 'root_depth')}) AS weight")
        )
        if self._targets is not None:
            pairs = pairs.join(
                self._targets.selectExpr("node AS dst"), "dst", "left_semi"
            ).select(pairs.columns)
        return top_n_per_group(
            pairs.union(read_plan.selectExpr("src", "NULL", "NULL")),
            ["src"],
            "weight DESC, dst",
            self._k,
        )

    def _table(self, prefixes: list[_ListPrefix]) -> DataFrame:
        rows = [
            {"src": prefix.src, "src_path": prefix.path, **prefix.span._asdict()}
            for prefix in prefixes
        ]
        return self._forest.links.sparkSession.createDataFrame(
            pa.Table.from_pylist(rows, _READS)
        )


def _get_ancestors(row: Row) -> list[tuple[int, int, str]]:
    return [(row.tree, depth, node) for depth, node in enumerate(row.path, 1)]


def _get_prefix_range(row: Row, n_leaves: int) -> LeafRange:
    """Return the range covering the first `n_leaves` leaves under the root."""
    return LeafRange(row.tree, len(row.path), row.path[-1], 0, n_leaves)


def _max_list_length(rows: list[Row]) -> int:
    return max(row.root_size for row in rows)
