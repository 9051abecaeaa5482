"""Hardware-independent cost metrics for Spark workloads."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from kinwalk.session import session_settings

AQE_DISABLED = {"spark.sql.adaptive.enabled": "false"}


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and count the rows output by its Parquet scans, before any downstream filter."""
    with session_settings(df.sparkSession, AQE_DISABLED):
        df = df.select("*")
        df.collect()
    leaves = (
        leaf for leaf, _ in iter_plan_leaves(df._jdf.queryExecution().executedPlan())
    )
    return sum(
        leaf.metrics().apply("numOutputRows").value()
        for leaf in leaves
        if "Scan parquet" in leaf.nodeName()
    )


def iter_plan_leaves(plan, ancestors: tuple[str, ...] = ()) -> Iterator[tuple]:
    """Yield each leaf node of a query plan with the names of its ancestor operators, nearest first."""
    children = plan.children()
    if children.isEmpty():
        yield plan, ancestors
    for child in map(children.apply, range(children.size())):
        yield from iter_plan_leaves(child, (plan.nodeName(), *ancestors))
