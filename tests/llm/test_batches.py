from __future__ import annotations

from kinwalk.llm import batches
from tests.compare import collect_rows


def measure_slice_sizes(df, slice_bytes=None):
    sizes_df = batches.map_slices(
        df,
        lambda batch: ([len(batch)], [batch.nbytes]),
        "n int, n_bytes int",
        slice_bytes,
    )
    return collect_rows(sizes_df)


def test_small_arrow_batches_are_combined_into_slices(spark):
    session = spark.newSession()
    texts_df = session.range(0, 2000, 1, 1).selectExpr(
        "repeat(string(id % 10), 10000) AS text"
    )
    sizes = measure_slice_sizes(texts_df, 8 << 20)
    assert sum(n for n, _ in sizes) == 2000 and len(sizes) == 3
    assert max(n_bytes for _, n_bytes in sizes) < 9 << 20

    n_batches = texts_df.mapInArrow(
        lambda iterator: (batch.slice(0, 1) for batch in iterator), texts_df.schema
    ).count()
    assert n_batches >= 2000 * 10000 // batches.TRANSFER_BYTES


def test_slice_row_count_is_bounded_for_small_rows(spark):
    sizes = [n for n, _ in measure_slice_sizes(spark.range(0, 50_000, 1, 1))]
    assert sum(sizes) == 50_000 and max(sizes) < 2 * batches.SLICE_ROWS


def test_preserves_configured_arrow_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(batches.TRANSFER_SETTING, "12345")
    batches.limit_arrow_batch_size(session)
    assert session.conf.get(batches.TRANSFER_SETTING) == "12345"
