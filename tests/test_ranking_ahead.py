"""Tests that large request batches reuse a single precomputed ranking of the forest."""

from __future__ import annotations

from kinwalk.operators import forest as forests
from kinwalk.operators.root_groups import RootGroups
from kinwalk.sources.scratch import scratch_scope
from kinwalk.streaming.requests import RequestServingJob
from tests import brute_force
from tests.compare import assert_rows_equal


def test_subsequent_batch_does_not_recompute_scores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(forests, "DOUBLING_BYTES", -1)
    links = brute_force.make_skewed_links(25)
    rankings = brute_force.top_k(brute_force.scores(links), 100)
    requests = [
        (n, album, n % 70 + 1) for n, album in enumerate([*rankings, *rankings])
    ]
    requests_df = spark.createDataFrame(
        requests, "request_id bigint, album string, list_size int"
    )
    job = RequestServingJob(
        requests_df,
        str(tmp_path),
        forests.Forest(spark.createDataFrame(links, brute_force.LINKS_SCHEMA), 4, 4),
    )
    with scratch_scope():
        job.store(requests_df.filter("request_id < 40"), 0)
    monkeypatch.delattr(RootGroups, "partners")
    job.store(requests_df.filter("request_id >= 40"), 1)
    assert_rows_equal(
        job.result(),
        [
            (n, "ok", [dst for dst, _ in rankings[album][:size]])
            for n, album, size in requests
        ],
    )
