"""Tests that the skew helpers return complete results and distribute hot keys across tasks."""

from __future__ import annotations

from collections import Counter

from kinwalk.operators import skew
from kinwalk.session import session_settings
from tests.compare import assert_rows_equal, collect_rows

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_df(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "if(id % 3 = 0, -1, id % 50) AS key", "id AS member", "1 + id % 4 AS weight"
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, everything_is_large):
    skewed_df = make_skewed_df(spark, 3000)
    totals_df = (
        skewed_df.groupBy("key").count().toDF("key", "n_members").filter("key <> 7")
    )
    with session_settings(
        spark, NO_COALESCING | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        salted_df = skew.salted_join_totals(
            skewed_df, totals_df, "key", "member", "left"
        )
        joined_rows = collect_rows(salted_df.selectExpr("*", "spark_partition_id()"))
    group_sizes = Counter(row[0] for row in joined_rows)
    assert len(joined_rows) == 3000 and all(
        row[3] == (None if row[0] == 7 else group_sizes[row[0]]) for row in joined_rows
    )
    assert (
        max(Counter(row[4] for row in joined_rows if row[0] == -1).values())
        < group_sizes[-1] / 2
    )


def test_running_total_distributes_hot_key_across_partitions(spark):
    with session_settings(spark, NO_COALESCING):
        totals_df = skew.add_running_total(
            make_skewed_df(spark, 3000), "key", "member", "weight"
        )
        rows = sorted(
            collect_rows(totals_df.selectExpr("*", "spark_partition_id() AS task"))
        )
    running_totals = Counter()
    for key, _, weight, start, *_ in rows:
        assert start == running_totals[key]
        running_totals[key] += weight
    assert {(row[0], row[4]) for row in rows} == set(running_totals.items())
    assert (
        len({(row[0], row[5]) for row in rows})
        == len({row[5] for row in rows})
        == len(running_totals)
    )
    assert len({row[6] for row in rows if row[0] == -1}) > 1


def test_repeat_rows_emits_all_copies_for_large_counts(spark, everything_is_large):
    counts = [(0,), (1,), (4,), (5,), (12,)]
    repeated_df = skew.repeat_rows(
        spark.createDataFrame(counts, "n bigint"), "n", "copy"
    )
    assert_rows_equal(repeated_df, [(n, copy) for (n,) in counts for copy in range(n)])


def test_tiled_join_emits_each_pair_once_and_balances_tasks(spark, everything_is_large):
    left_df = make_skewed_df(spark, 300).toDF("key", "a", "x")
    right_df = make_skewed_df(spark, 120).toDF("key", "b", "y")
    pairing = skew.Pairing(left_df, right_df, ["key"], ("a", "b"))
    pairs = collect_rows(
        pairing.rows().selectExpr("a", "b", "spark_partition_id() AS task")
    )
    assert sorted(pair[:2] for pair in pairs) == sorted(
        collect_rows(left_df.join(right_df, "key").select("a", "b"))
    )
    assert pairing.n_pairs == len(pairs)
    assert (
        max(Counter(pair[2] for pair in pairs).values())
        < 1.5 * len(pairs) / pairing.n_tasks
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    skew.top_n_per_group(make_skewed_df(spark, 100), ["key"], "member", 3).explain()
    assert "Partial" in capsys.readouterr().out.partition("Exchange")[2]


def test_prepare_for_skew_join_lets_aqe_split_skewed_partitions(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        skewed_df = make_skewed_df(spark, 9000)
        joined_df = skewed_df.join(
            skew.prepare_for_skew_join(skewed_df.groupBy("key").count(), "key"), "key"
        )
        assert len(joined_df.collect()) == 9000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_running_total_range_partitions_only_large_groups(spark, staged, monkeypatch):
    monkeypatch.setattr(skew, "GROUP_LIMIT", 10)
    group_sizes = {"hub": 30, **{f"tag {i}": 1 + i % 10 for i in range(40)}}
    rows = [
        (key, position, 2)
        for key, size in group_sizes.items()
        for position in range(size)
    ]
    input_df = spark.createDataFrame(rows, "tag string, at int, n long")
    totals = skew.add_skew_aware_running_total(input_df, "tag", "at", "n").collect()
    assert sorted(row[:5] for row in totals) == sorted(
        (key, position, n, 2 * position, 2 * group_sizes[key])
        for key, position, n in rows
    )
    assert (
        len({(row.tag, row.tag_id) for row in totals})
        == len({row.tag_id for row in totals})
        == len(group_sizes)
    )
    assert max(table.count for table in staged) == group_sizes["hub"]
