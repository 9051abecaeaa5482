"""Tests for scratch storage, upserted tables and releases."""

from __future__ import annotations
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from kinwalk.sources import files, scratch
from tests.compare import assert_rows_equal

COUNTS_SCHEMA = "word string, n bigint"


def get_input_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_staged_table_is_stored_under_shared_root_until_scope_exits(spark):
    with scratch.scratch_scope():
        staged = scratch.StagedTable(spark.range(5), total="sum(id)")
        staging_dir = get_input_dir(staged.rows)
        assert staging_dir.parent == Path(urlparse(scratch.get_shared_root(spark)).path)
        assert (staged.count, staged.measures) == (5, {"total": 10})
    assert staging_dir.parent.exists() and not staging_dir.exists()


def test_materialize_deletes_intermediates_and_keeps_result_until_scope_exits(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(scratch.stage(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    with scratch.scratch_scope():
        result_df = scratch.materialize_and_clean_up(build_result)
        assert not get_input_dir(intermediate_dfs[0]).exists()
        assert_rows_equal(result_df, [(1,), (2,)])
    assert not get_input_dir(result_df).exists()


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
