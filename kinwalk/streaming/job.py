"""Base class for streaming jobs, with checkpointing, disk-backed state and exactly-once batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kinwalk.session import session_settings
from kinwalk.sources.scratch import StagedTable, scratch_scope

# State grows with the stream, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a lookup for every key written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that maintains tables under `path`. A new job on the same path resumes from the checkpoint.

    After a failure, Spark replays the last micro-batch with the same batch ID. Subclasses write through
    `MergeTable.upsert`, which skips committed batch IDs, so no data is lost or double-counted.
    """

    output_mode = "append"

    def __init__(self, source_df: DataFrame, path: str):
        self.source = source_df
        self.path = path
        self.spark = source_df.sparkSession

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return source_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the combined result of all batches committed so far."""

    def start(self, state_partitions: int | None = None, **trigger) -> StreamingQuery:
        """Start the streaming query, passing `trigger` to `DataStreamWriter.trigger`.

        `state_partitions` is fixed by the first run on a given path. It defaults to the
        session's number of shuffle partitions.
        """
        writer = (
            self.prepare(self.source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.path}/progress")
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in STATE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        # The query copies the session settings at startup, so they can be restored right afterwards.
        with session_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(state_partitions, availableNow=True).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so stateful operators run exactly once, however often `store` reads it.
        with scratch_scope():
            staged_batch = StagedTable(batch_df)
            if staged_batch.count:
                self.store(staged_batch.rows_in(self.spark), batch_id)
