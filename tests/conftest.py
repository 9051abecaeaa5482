from __future__ import annotations

import os

import pytest

from kinwalk.operators import (
    forest,
    root_groups,
    skew,
    walk_index,
    wide_nodes,
    wide_scan,
)
from kinwalk.session import build_session
from kinwalk.sources import keyed_table, scratch

pytest.register_assert_rewrite("tests.compare", "tests.brute_force")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        # Query planning dominates on tiny inputs, and it runs fastest with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        # Fail on joins that have no join keys.
        "spark.sql.crossJoin.enabled": "false",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture
def staged(monkeypatch) -> list[scratch.StagedTable]:
    """Record every staging table written during the test."""
    tables = []
    original_init = scratch.StagedTable.__init__

    def init_and_record(table, df, **metrics):
        original_init(table, df, **metrics)
        tables.append(table)

    monkeypatch.setattr(scratch.StagedTable, "__init__", init_and_record)
    return tables


@pytest.fixture
def everything_is_large(monkeypatch):
    """Lower every size threshold so that a few dozen rows exercise the code paths for high-degree nodes."""
    monkeypatch.setattr(skew, "GROUP_LIMIT", 4)
    monkeypatch.setattr(skew, "TILE_SIDE", 5)
    monkeypatch.setattr(skew, "LEAST_SHARE", 2)
    monkeypatch.setattr(scratch, "LOOKUP_ROWS", 0)
    monkeypatch.setattr(forest, "DOUBLING_BYTES", -1)
    monkeypatch.setattr(keyed_table, "FEW_KEYS", 2)
    monkeypatch.setattr(walk_index, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(walk_index, "BLOCKS_PER_PAGE", 1)
    monkeypatch.setattr(root_groups, "WIDEST_ROOT", 12)
    monkeypatch.setattr(root_groups, "MEETINGS_PER_BUCKET", 100)
    monkeypatch.setattr(root_groups, "LEAVES_COPIED_AT_ONCE", 20)
    monkeypatch.setattr(wide_scan, "MEETINGS_PER_SOURCE", 0)
    monkeypatch.setattr(wide_nodes, "NARROW_NODE", 4)
    monkeypatch.setattr(wide_nodes, "SOURCES_PER_TILE", 12)
    monkeypatch.setattr(wide_nodes, "TARGETS_PER_TILE", 16)
