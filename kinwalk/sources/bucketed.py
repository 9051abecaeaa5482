"""Bucketed Parquet tables that can be joined on their bucket keys without a shuffle.

Spark reads bucketing metadata only from its catalog. Each directory is registered as an external table only while
it is being written or opened, so any session can use it without a metastore or a leftover catalog entry.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kinwalk.sources import files


def get_max_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))


def write(df: DataFrame, keys: list[str], n_buckets: int, path: str) -> dict:
    """Write a new directory with one sorted file per bucket and return the metadata required by `read`."""
    writer = (
        df.repartition(n_buckets, *keys).write.bucketBy(n_buckets, keys).sortBy(keys)
    )
    with _temp_table_name(df.sparkSession) as name:
        writer.saveAsTable(
            name, "parquet", path=files.qualify_path(df.sparkSession, path)
        )
    return {
        "schema": df.schema.toNullable().toDDL(),
        "keys": keys,
        "n_buckets": n_buckets,
    }


def read(spark: SparkSession, path: str, metadata: dict) -> DataFrame:
    keys = ", ".join(metadata["keys"])
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    bucket_spec = (
        f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {metadata['n_buckets']} BUCKETS"
    )
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({metadata['schema']}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(name).select("*")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and resolved DataFrames stay valid."""
    name = f"kinwalk_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
