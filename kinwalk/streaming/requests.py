"""Streaming job that serves similar-album requests from a stored forest."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kinwalk.operators.forest import Forest
from kinwalk.operators.serving import answer_requests, precompute_rankings
from kinwalk.sources.merge_table import MergeTable
from kinwalk.streaming.job import StreamJob


class RequestServingJob(StreamJob):
    """Append exactly one `(request_id, status, neighbors)` row per request, even for late or duplicate requests.

    With an indexed forest, each batch reads only the roots of the requested albums. The first batch that
    covers much of a large forest precomputes all rankings, and later batches look up their neighbor lists.
    """

    def __init__(self, requests_df: DataFrame, path: str, forest: Forest):
        super().__init__(requests_df, path)
        self._forest = forest.traced()
        schema = "request_id bigint, status string, neighbors array<string>"
        self.answers = MergeTable(self.spark, f"{path}/answers", schema)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.select("request_id", "album", "list_size").dropDuplicates(
            ["request_id"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        precompute_rankings(self._forest, batch_df)
        self.answers.upsert(
            batch_id, answer_requests(self._forest, batch_df, with_scores=False)
        )

    def result(self) -> DataFrame:
        return self.answers.read()
