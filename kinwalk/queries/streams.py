"""Streaming job backfills that replay a stored event log in arrival order."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kinwalk.operators.skew import get_task_count
from kinwalk.queries import inputs
from kinwalk.sources.replay import Inbox
from kinwalk.sources.scratch import ScratchDir, make_unique_path, scratch_scope
from kinwalk.sources.tables import read_table
from kinwalk.streaming.ingest import CatalogUpdates, EdgeCounts, LineIngest
from kinwalk.streaming.job import StreamJob
from kinwalk.streaming.requests import RequestServingJob
from kinwalk.streaming.tags import DailyPopularTags, TagCooccurrence

N_DELIVERIES = 3
ROWS_PER_STATE_PARTITION = 10_000_000


def stream_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the export as text files and return the weighted edge table."""
    return _backfill(
        LineIngest,
        inputs.read_export_lines(spark, data_dir),
        position="line_id",
        text_column="line",
    )


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all updates and return the latest version of each changed album, including deletions."""
    return _backfill(CatalogUpdates, read_table(spark, data_dir, "album_tag_updates"))


def stream_edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with its distinct tagging event count and its first and last event times."""
    return _backfill(EdgeCounts, inputs.taggings(spark, data_dir))


def stream_daily_popular_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most used tags per day, excluding events that arrived more than a day late."""
    return _backfill(DailyPopularTags, inputs.taggings(spark, data_dir))


def stream_tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the albums on which each pair of tags co-occurs."""
    return _backfill(TagCooccurrence, inputs.taggings(spark, data_dir))


def stream_similar_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and neighbors for each request, served from the stored forest's index."""
    job = partial(RequestServingJob, forest=inputs.load_indexed_forest(spark, data_dir))
    return _backfill(job, read_table(spark, data_dir, "similar_requests"))


def _backfill(
    job: Callable[[DataFrame, str], StreamJob], log_df: DataFrame, **layout: str
) -> DataFrame:
    """Replay the log in chunks, restarting the job from its checkpoint for each chunk."""
    output_path = make_unique_path(log_df.sparkSession, "backfill")
    state_partitions = get_task_count(log_df, log_df.count(), ROWS_PER_STATE_PARTITION)
    with scratch_scope():
        inbox = Inbox(log_df, ScratchDir(log_df.sparkSession, "inbox").path, **layout)
        for _ in inbox.deliveries(N_DELIVERIES):
            job(inbox.stream(), output_path).catch_up(state_partitions)
        return job(inbox.stream(), output_path).result()
