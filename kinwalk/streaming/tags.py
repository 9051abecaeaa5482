"""Streaming jobs that incrementally update tag statistics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinwalk.functions.times import utc_day
from kinwalk.operators.cooccurrence import pair_sums
from kinwalk.operators.graph import drop_incomplete_edges
from kinwalk.operators.skew import top_n_per_group
from kinwalk.sources.merge_table import MergeTable, summing
from kinwalk.streaming.job import StreamJob

# Changing the shard count invalidates checkpointed state.
TAG_SHARDS = 4


class DailyPopularTags(StreamJob):
    """Compute the top `n` tags per UTC event-time day from a stream of tagging events.

    Events received more than `lateness` after their event time are routed to the `too_late` table. Lateness
    depends only on each event's own timestamps, so the result is independent of micro-batch boundaries.
    No watermark is used, as it would drop files delivered out of order; deduplication state retains every id.
    """

    def __init__(
        self,
        taggings: DataFrame,
        path: str,
        n: int = 100,
        lateness: timedelta = timedelta(hours=24),
    ):
        super().__init__(taggings, path)
        self._n = n
        self._is_late = f"unix_micros(received_at) - unix_micros(tagged_at) > {lateness // timedelta(microseconds=1)}"
        schema = "day date, tag string, n_events bigint"
        self.counts = MergeTable(
            self.spark, f"{path}/counts", schema, summing("n_events")
        )
        self.too_late = MergeTable(
            self.spark, f"{path}/too_late", taggings.schema.toDDL()
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return (
            drop_incomplete_edges(source_df)
            .filter("tagged_at IS NOT NULL")
            .dropDuplicates(["tagging_id"])
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.too_late.upsert(batch_id, batch_df.filter(self._is_late))
        on_time_df = batch_df.filter(f"NOT ({self._is_late})").withColumn(
            "day", utc_day("tagged_at")
        )
        self.counts.upsert(
            batch_id, on_time_df.selectExpr("day", "tag", "1L AS n_events")
        )

    def result(self) -> DataFrame:
        ranked_df = top_n_per_group(
            self.counts.read(), ["day"], "n_events DESC, tag", self._n
        )
        return ranked_df.select("day", "rank", "tag", "n_events")


class TagCooccurrence(StreamJob):
    """Count the albums that share each pair of tags, as `(tag_a, tag_b, n_albums)`, from tagging events.

    Each micro-batch pairs only its new edges, with each other and with existing edges of the same album. Both come
    from keyed state, so a batch reads only the tags of its own albums, regardless of the total album count. Each
    album's tag state is sharded, and pairs for large albums are generated in tiles.
    """

    output_mode = "update"

    def __init__(self, taggings: DataFrame, path: str):
        super().__init__(taggings, path)
        schema = "tag_a string, tag_b string, n_albums bigint"
        self.counts = MergeTable(
            self.spark,
            f"{path}/counts",
            schema,
            summing("n_albums"),
            fan_in=4,
            merged_batches=True,
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Return `(album, tag, is_new)` rows for each newly seen edge, plus all edges of the albums in the batch."""
        edges_df = drop_incomplete_edges(source_df).select("album", "tag")
        # Replicate each event to every shard of its album, because update mode emits only updated keys. Repartition
        # by album first, so that partial aggregation outputs a single set per album and shard.
        sharded_df = edges_df.repartition("album").selectExpr(
            "*", f"explode(sequence(0, {TAG_SHARDS - 1})) AS shard"
        )
        shard_tags = expr(
            f"collect_set(if(pmod(hash(tag), {TAG_SHARDS}) = shard, tag, NULL)) AS tags"
        )
        state_df = (
            sharded_df.groupBy("album", "shard")
            .agg(shard_tags)
            .selectExpr("album", "explode(tags)", "false")
        )
        return (
            edges_df.dropDuplicates().selectExpr("*", "true AS is_new").union(state_df)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Weights are doubled: a new-old pair adds 2. A new tag has two rows, so a new-new pair adds 2 - 1 each way.
        weight_exprs = (
            "if(is_new, 1L, NULL) AS as_src",
            "if(is_new, -1L, 2L) AS as_dst",
        )
        counts_df = (
            pair_sums(
                batch_df.selectExpr("album AS group", "tag AS member", *weight_exprs)
            )
            .filter("src <> dst")
            .groupBy(
                expr("least(src, dst) AS tag_a"), expr("greatest(src, dst) AS tag_b")
            )
            .agg(expr("sum(total) DIV 2 AS n_albums"))
        )
        self.counts.upsert(batch_id, counts_df)

    def result(self) -> DataFrame:
        return self.counts.read()
