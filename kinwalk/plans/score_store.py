"""Persisted pair scores and neighbor lists that are updated incrementally, without a full recompute."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from kinwalk.functions.weights import Scoring, Weights
from kinwalk.operators.forest import Forest
from kinwalk.operators.neighbors import neighbor_lists
from kinwalk.operators.scores import aggregate_pair_weights
from kinwalk.sources import files
from kinwalk.sources.merge_table import MergeTable
from kinwalk.sources.scratch import stage


class ScoreTable:
    """Pair scores accumulated incrementally as trees are added. Weights are integers, so their sums are exact."""

    MOST_TREES = 1000

    def __init__(
        self, spark: SparkSession, path: str, max_depth: int, decay: float = 0.8
    ):
        files.record_or_validate_settings(
            spark, f"{path}/settings", {"max_depth": max_depth, "decay": decay}
        )
        self._max_depth = max_depth
        self._weights = Weights(Scoring(decay), self.MOST_TREES, max_depth)
        schema = (
            f"src string, dst string, trees_met int, weight {self._weights.sql_type}"
        )
        self._table = MergeTable(
            spark, path, schema, _add_up, fan_in=4, merged_batches=True
        )

    def trees(self) -> set[int]:
        """Return the ids of the trees processed so far."""
        return set(self._table.notes().get("trees", ()))

    def add_trees(self, forest: Forest, trees: Iterable[int]) -> bool:
        """Add the pair weights from the given trees of `forest`, skipping trees that were already processed."""
        processed = self.trees()
        new_trees = sorted(set(trees) - processed)
        if not new_trees:
            return False
        if forest.max_depth > self._max_depth:
            raise ValueError(
                f"the table was set up for trees of depth {self._max_depth} at most"
            )
        pair_weights = aggregate_pair_weights(
            forest.with_trees(new_trees), self._weights
        ).filter("src < dst")
        return self._table.upsert(
            f"from-tree-{new_trees[0]}",
            pair_weights,
            trees=sorted(processed.union(new_trees)),
        )

    def read(self) -> DataFrame:
        """Return `(src, dst, trees_met, raw, score)`, one row per pair with `src < dst`."""
        pairs = self._table.read().selectExpr(
            "src", "dst", "trees_met", f"{self._weights.raw('weight')} AS raw"
        )
        return pairs.selectExpr("*", f"raw / {max(len(self.trees()), 1)} AS score")


class ListTable:
    """Persisted top-k neighbor lists that support deleting albums without rerunning the walks."""

    SCHEMA = "src string, revision int, withdrawn boolean, neighbors array<string>"

    def __init__(self, spark: SparkSession, path: str, k: int = 10):
        files.record_or_validate_settings(spark, f"{path}/settings", {"k": k})
        self._k = k
        self._table = MergeTable(spark, path, self.SCHEMA, _get_latest_revision)

    def fill(self, forest: Forest) -> bool:
        """Write every leaf's neighbor list as revision 0."""
        lists = neighbor_lists(forest, self._k)
        return self._table.upsert(
            "all",
            lists.selectExpr("src", "0 AS revision", "false AS withdrawn", "neighbors"),
        )

    def withdraw(self, batch_id: str | int, forest: Forest, albums: DataFrame) -> bool:
        """Soft-delete the lists of `albums` (column `node`) and recompute only the lists that reference them."""
        current = self._table.read()
        already_deleted = current.filter("withdrawn").selectExpr("src AS node")
        deleted = stage(albums.select("node").union(already_deleted).distinct())
        remaining = current.selectExpr("src AS node", "neighbors").join(
            deleted, "node", "left_anti"
        )
        affected = stage(
            remaining.selectExpr("node", "explode(neighbors) AS dst")
            .join(deleted.selectExpr("node AS dst"), "dst", "left_semi")
            .select("node")
            .distinct()
        )
        changes = (
            neighbor_lists(
                forest, self._k, sources=affected, targets=remaining.select("node")
            )
            .selectExpr("src", "false AS withdrawn", "neighbors")
            .union(albums.selectExpr("node", "true", "array()"))
            .withColumn("revision", lit(self._table.n_batches()))
        )
        return self._table.upsert(f"withdrawal-{batch_id}", changes)

    def read(self) -> DataFrame:
        """Return the current `(src, neighbors, revision)` rows. `revision` is 0 for a list that was never updated."""
        return (
            self._table.read()
            .filter("NOT withdrawn")
            .select("src", "neighbors", "revision")
        )


def _add_up(credits: DataFrame) -> DataFrame:
    """Sum `trees_met` and `weight` per pair.

    Pairs are unique within a batch, so map-side aggregation is skipped. Partitioning by `src` co-locates its pairs.
    """
    pairs = credits.repartition("src").groupBy("src", "dst")
    return pairs.agg(
        expr("int(sum(trees_met)) AS trees_met"), expr("sum(weight) AS weight")
    )


def _get_latest_revision(lists: DataFrame) -> DataFrame:
    latest = expr("max_by(struct(revision, withdrawn, neighbors), revision) AS latest")
    return lists.groupBy("src").agg(latest).select("src", "latest.*")
