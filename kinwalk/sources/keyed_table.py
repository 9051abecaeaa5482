"""Parquet tables that support key lookups without a full scan.

Rows are sorted by key hash and range-partitioned into directories called *buckets*. A lookup first applies
partition pruning to select the buckets for its keys, then uses Parquet statistics to read only a few small pages.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable
from functools import cached_property
from itertools import batched, chain, islice
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

# Storage layout version. Increment it whenever a change breaks lookups on existing tables.
LAYOUT = 1
ROWS_PER_BUCKET = 2_000_000
FEWEST_BUCKETS = 16
ROWS_PER_PAGE = 512
# Maximum number of keys to inline in the scan filter. Larger lookups only prune buckets.
FEW_KEYS = 500
# Spark pushes down longer IN lists as little more than a min/max range, which skips very few pages.
_KEYS_PER_LIST = 10


class KeyedTable:
    """A table under `path`, opened with the metadata returned by `KeyedTable.write`.

    Lookups return a superset of the requested rows, so callers must join or filter the result.
    """

    def __init__(self, spark: SparkSession, path: str, description: dict):
        if description.get("layout") != LAYOUT:
            raise ValueError(f"{path} was written in another layout; build it again")
        self._spark = spark
        self._folder = f"{path}/{description['folder']}"
        self._schema, self._key, self._n_buckets = (
            description[name] for name in ("schema", "key", "n_buckets")
        )

    @staticmethod
    def write(df: DataFrame, key: list[str], n_rows: int, path: str) -> dict:
        """Write about `n_rows` rows to a new directory under `path`. The rows of each key must fit in one bucket."""
        folder = f"{key[-1]}-{uuid.uuid4().hex}"
        n_buckets = max(math.ceil(n_rows / ROWS_PER_BUCKET), FEWEST_BUCKETS)
        hashed_df = df.selectExpr(
            "*",
            f"{_key_hash_sql(key)} AS key_hash",
            f"{_bucket_id_sql(n_buckets)} AS bucket",
        )
        sorted_df = hashed_df.repartitionById(n_buckets, "bucket").sortWithinPartitions(
            "bucket", "key_hash"
        )
        writer = sorted_df.write.partitionBy("bucket").option(
            "parquet.page.row.count.limit", ROWS_PER_PAGE
        )
        writer.parquet(f"{path}/{folder}")
        schema = hashed_df.schema.toNullable().toDDL()
        return {
            "layout": LAYOUT,
            "folder": folder,
            "schema": schema,
            "key": key,
            "n_buckets": n_buckets,
        }

    @property
    def rows(self) -> DataFrame:
        return self._where("true")

    def fetch(self, keys: Iterable[tuple]) -> DataFrame:
        """Look up `keys`, each a tuple of strings and integers, without triggering a Spark job."""
        hashes = (crc32("|".join(map(str, key)).encode()) for key in keys)
        first_hashes = list(islice(hashes, FEW_KEYS + 1))
        if len(first_hashes) <= FEW_KEYS:
            return self._with_hashes(first_hashes)
        return self._where(
            _in_list_sql("bucket", map(self._bucket_of, chain(first_hashes, hashes)))
        )

    def matching(self, wanted: DataFrame) -> DataFrame:
        """Look up any number of keys, given as a DataFrame with the table's key columns."""
        hashes_df = wanted.selectExpr(f"{_key_hash_sql(self._key)} AS key_hash")
        first_hashes = [row.key_hash for row in hashes_df.distinct().take(FEW_KEYS + 1)]
        if len(first_hashes) <= FEW_KEYS:
            return self._with_hashes(first_hashes)
        buckets = hashes_df.selectExpr(
            f"collect_set({_bucket_id_sql(self._n_buckets)})"
        ).first()[0]
        return self._where(_in_list_sql("bucket", buckets))

    @cached_property
    def _stored(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._folder)

    def _bucket_of(self, key_hash: int) -> int:
        return key_hash * self._n_buckets >> 32

    def _with_hashes(self, hashes: list[int]) -> DataFrame:
        buckets = map(self._bucket_of, hashes)
        predicates = [
            _in_list_sql("key_hash", chunk) for chunk in batched(hashes, _KEYS_PER_LIST)
        ]
        return self._where(
            f"{_in_list_sql('bucket', buckets)} AND ({' OR '.join(predicates) or 'false'})"
        )

    def _where(self, condition: str) -> DataFrame:
        return self._stored.filter(condition).drop("key_hash", "bucket")


def _key_hash_sql(key: list[str]) -> str:
    return f"crc32(binary(concat_ws('|', {', '.join(key)})))"


def _bucket_id_sql(n_buckets: int) -> str:
    return f"int(shiftright(key_hash * {n_buckets}, 32))"


def _in_list_sql(column: str, values: Iterable[int]) -> str:
    return f"{column} IN ({', '.join(map(str, sorted(set(values)))) or 'NULL'})"
