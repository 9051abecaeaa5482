"""Read and write the site's tables. Each is a file or directory named `<name>.parquet` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinwalk.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that detects table rewrites using only file names, total size and modification time."""
    file_system, hadoop_path = files.locate(spark, f"{data_dir}/{name}.parquet")
    file_paths = sorted(
        spark.read.format("binaryFile").load(hadoop_path.toString()).inputFiles()
    )
    n_bytes = file_system.getContentSummary(hadoop_path).getLength()
    return files.digest(
        [
            file_paths,
            n_bytes,
            file_system.getFileStatus(hadoop_path).getModificationTime(),
        ]
    )


def checksum(rows: DataFrame) -> str:
    """Return an order-independent checksum of the rows."""
    return str(
        rows.selectExpr("sum(cast(xxhash64(*) AS decimal(38, 0)))").first()[0] or 0
    )


def write_table(
    rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)
