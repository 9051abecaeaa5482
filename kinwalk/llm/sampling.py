"""Size-limited sampling of labeled rows for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, expr, lit

MAX_CLASSES = 1_000


def class_sizes(df: DataFrame) -> dict:
    """Return the row count for each `label`, sorted by label."""
    class_counts = df.groupBy("label").count().orderBy("label").take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"cannot learn more than {MAX_CLASSES} labels")
    return dict(class_counts)


def balanced_sample(
    df: DataFrame, class_counts: dict, key_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` distinct rows, approximately balanced across the labels that have enough rows.

    Rows are selected by a hash of `key_col`, so the sample is deterministic regardless of partitioning or retries.
    """
    class_size = (
        create_map(*(lit(x) for entry in class_counts.items() for x in entry))[
            col("label")
        ]
        if class_counts
        else 0
    )
    priority = (
        expr(f"(shiftrightunsigned(xxhash64({key_col}), 11) / pow(2, 53))") * class_size
    )
    sampled = df.filter(priority < max_rows / max(len(class_counts), 1)).distinct()
    return sampled.orderBy(priority, *df.columns).limit(max_rows)
