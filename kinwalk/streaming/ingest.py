"""Streaming ingestion jobs that update the catalog and the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinwalk.functions.tag_lines import is_tagged
from kinwalk.operators import catalog
from kinwalk.operators.graph import drop_incomplete_edges, parse_edges, parse_tag_lists
from kinwalk.sources.merge_table import MergeTable, summing
from kinwalk.streaming.job import StreamJob


class LineIngest(StreamJob):
    """Aggregate export lines into `(album, tag, n_edges)`. Lines that produce no edges go to `quarantine`."""

    def __init__(self, lines_df: DataFrame, path: str):
        super().__init__(lines_df, path)
        schema = "album string, tag string, n_edges bigint"
        self.edges = MergeTable(self.spark, f"{path}/edges", schema, summing("n_edges"))
        self.quarantine = MergeTable(self.spark, f"{path}/quarantine", "line string")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.upsert(
            batch_id,
            parse_tag_lists(batch_df).filter(~is_tagged("tags")).select("line"),
        )
        self.edges.upsert(
            batch_id, parse_edges(batch_df).selectExpr("*", "1L AS n_edges")
        )

    def result(self) -> DataFrame:
        return self.edges.read()


class CatalogUpdates(StreamJob):
    """Upsert the latest version of each changed album. Updates are considered however late they arrive."""

    def __init__(self, updates: DataFrame, path: str):
        super().__init__(updates, path)
        self.albums = MergeTable(
            self.spark,
            f"{path}/albums",
            catalog.VERSION_SCHEMA,
            catalog.latest_versions,
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return catalog.update_versions(source_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.albums.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.albums.read()


class EdgeCounts(StreamJob):
    """Deduplicate tagging events and aggregate them into `(album, tag, n_events, first_at, last_at)`.

    Duplicates can arrive arbitrarily late, so event IDs are kept in state without a watermark.
    """

    SCHEMA = "album string, tag string, n_events bigint, first_at timestamp, last_at timestamp"

    def __init__(self, taggings_df: DataFrame, path: str):
        super().__init__(taggings_df, path)
        self.edges = MergeTable(self.spark, f"{path}/edges", self.SCHEMA, self._combine)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        events_df = drop_incomplete_edges(source_df).dropDuplicates(["tagging_id"])
        return events_df.selectExpr(
            "album",
            "tag",
            "1L AS n_events",
            "tagged_at AS first_at",
            "tagged_at AS last_at",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.edges.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.edges.read()

    @staticmethod
    def _combine(edges_df: DataFrame) -> DataFrame:
        return edges_df.groupBy("album", "tag").agg(
            expr("sum(n_events) AS n_events"),
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
        )
