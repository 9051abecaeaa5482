"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates the lineage of an iterative job and protects the result against executor loss.
Reading it back also gives the optimizer actual sizes instead of estimates.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from kinwalk.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# A staged table within both thresholds is eligible for broadcast.
LOOKUP_ROWS = 1_000_000
LOOKUP_BYTES = 8 << 20

_scoped_scratch_dirs: ContextVar[list[ScratchDir] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kinwalk-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path under the shared root."""
    return f"{get_shared_root(spark)}/kinwalk-{label}-{uuid.uuid4().hex}"


class ScratchDir:
    """A temporary directory at `path`, deleted when its `scratch_scope` exits or, if unscoped, on application exit."""

    def __init__(self, spark: SparkSession, label: str):
        self.path = make_unique_path(spark, label)
        self._file_system, self._folder = files.locate(spark, self.path)
        self._file_system.mkdirs(self._folder)
        self._file_system.deleteOnExit(self._folder)
        if (scratch_dirs := _scoped_scratch_dirs.get()) is not None:
            scratch_dirs.append(self)

    def discard(self) -> None:
        """Delete the directory immediately. Call only when nothing will read it again."""
        self._file_system.delete(self._folder, True)
        self._file_system.cancelDeleteOnExit(self._folder)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


class StagedTable(ScratchDir):
    """A DataFrame materialized in a scratch directory.

    `measures` are SQL aggregates observed during the write, without an extra pass. Their values are
    available in `self.measures`, and the row count in `self.count`.
    """

    def __init__(self, rows: DataFrame, **measures: str):
        super().__init__(rows.sparkSession, "stage")
        observation = Observation()
        agg_exprs = [expr(f"{sql} AS {name}") for name, sql in measures.items()]
        rows.observe(observation, expr("count(1) AS n_rows"), *agg_exprs).write.mode(
            "append"
        ).parquet(self.path)
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(self.path)
        self.measures = dict(observation.get)
        self.count = self.measures.pop("n_rows")

    def rows_in(self, spark: SparkSession) -> DataFrame:
        """Read the table in another session. A streaming query's own session has adaptive execution disabled."""
        return spark.read.schema(self.rows.schema).parquet(self.path)

    def lookup(self) -> DataFrame:
        """Return the rows for a join, with a broadcast hint if their measured size is within the thresholds."""
        n_bytes = self._file_system.getContentSummary(self._folder).getLength()
        return (
            broadcast(self.rows)
            if self.count <= LOOKUP_ROWS and n_bytes <= LOOKUP_BYTES
            else self.rows
        )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared storage and read it back."""
    return StagedTable(rows).rows


def stage_unscoped(rows: DataFrame) -> DataFrame:
    """Stage a DataFrame outside any active `scratch_scope`. Its files are deleted on application exit."""
    return Context().run(stage, rows)


@contextmanager
def scratch_scope() -> Iterator[Callable[..., StagedTable]]:
    """Delete everything staged in the block on exit. Yields a `StagedTable` factory whose tables outlive the scope."""
    scratch_dirs: list[ScratchDir] = []
    outer_context = copy_context()
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield lambda rows, **measures: outer_context.copy().run(
            StagedTable, rows, **measures
        )
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()


def materialize_and_clean_up(compute_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute_fn` and delete the intermediate tables it staged."""
    with scratch_scope() as stage_in_outer_scope:
        return stage_in_outer_scope(compute_fn()).rows


def iterate(
    step_fn: Callable[[DataFrame], DataFrame], state_df: DataFrame, n_steps: int
) -> DataFrame:
    """Apply `step_fn` for `n_steps` iterations, materializing each state and deleting the previous one."""
    previous = None
    for _ in range(n_steps):
        current = StagedTable(step_fn(state_df))
        if previous:
            previous.discard()
        previous, state_df = current, current.rows
    return state_df
