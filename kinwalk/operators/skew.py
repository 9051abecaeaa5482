"""Skew-aware group operations that stay distributed when one key holds much of the data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from kinwalk.sources.scratch import StagedTable, stage

# Maximum number of rows from a single group to sort in one task or hold in one array.
GROUP_LIMIT = 500_000
# Pairs are generated in square tiles of about this many rows per side.
TILE_SIDE = 512
PAIRS_PER_TASK = 4_000_000
# Keys with at most this many rows are never salted.
LEAST_SHARE = 256


def get_task_count(rows: DataFrame, n_units: int, units_per_task: int) -> int:
    """Return the number of tasks needed for `n_units` of work, with a minimum of one per cluster core."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, math.ceil(n_units / units_per_task))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return get_task_count(
        rows, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, using an explicit partition count so that AQE does not coalesce the result."""
    return rows.repartition(_get_shuffle_partitions(rows), *keys)


def prepare_for_skew_join(totals: DataFrame, key: str) -> DataFrame:
    """Prepare per-key totals to be joined back to rows that may be skewed on `key`.

    AQE splits a skewed join only if it has shuffled both sides itself, and it does not shuffle the output
    of an aggregation on the join key. Wrapping the key in a no-op expression forces that shuffle. AQE also
    skips a split that would add a shuffle for the next operator, unless the session has the `RECOMMENDED_SETTINGS`.
    """
    return totals.withColumn(key, expr(f"greatest({key}, {key})"))


def salted_join_totals(
    rows: DataFrame, totals: DataFrame, key: str, salt_cols: str, how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed on `key`, with `totals`: one row per key, with its row count in `n_members`.

    Rows with a hot key are salted by hashing `salt_cols`, which must vary within the key, and the key's
    totals are replicated for every salt. A key is hot if it holds over a quarter of an average partition,
    so there are at most four hot keys per partition, few enough to broadcast.
    """
    staged_totals = StagedTable(
        totals, n_joined="sum(n_members)", largest="max(n_members)"
    )
    threshold = max(
        LEAST_SHARE,
        math.ceil(
            (staged_totals.measures["n_joined"] or 0)
            / (4 * _get_shuffle_partitions(rows))
        ),
    )
    if (staged_totals.measures["largest"] or 0) <= threshold:
        return rows.join(staged_totals.lookup(), key, how)

    n_salts = f"greatest(ceil(n_members / {threshold}), 1)"
    hot_keys = broadcast(
        staged_totals.rows.filter(f"n_members > {threshold}").selectExpr(
            key, f"{n_salts} AS n_salts"
        )
    )
    salted = rows.join(hot_keys, key, "left").withColumn(
        "salt", expr(f"pmod(xxhash64({salt_cols}), coalesce(n_salts, 1))")
    )
    replicated_totals = staged_totals.lookup().withColumn(
        "salt", expr(f"explode(sequence(0L, {n_salts} - 1))")
    )
    return salted.join(replicated_totals, [key, "salt"], how).drop("n_salts", "salt")


def top_n_per_group(
    rows: DataFrame, keys: list[str], order_by: str, n: int
) -> DataFrame:
    """Return the first `n` rows of each group by the SQL ordering `order_by`, with a 1-based `rank`.

    Spark applies the limit in every task before the shuffle, so even a skewed group shuffles few rows.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS rank"
    return rows.selectExpr("*", rank_expr).filter(f"rank <= {int(n)}")


def add_running_total(
    rows: DataFrame, key: str, order_by: str, weight: str, n_rows: int | None = None
) -> DataFrame:
    """Add a running total of `weight` within each group, ordered by `order_by`.

    Adds `<key>_start` (the total of the preceding rows), `<key>_total` and `<key>_id`, a unique group id.
    `order_by` must be unique within a group. Unless `n_rows` rules out large groups, the rows are
    range-partitioned, and only the per-range subtotals are combined in a single task.
    """
    if n_rows is not None and n_rows <= GROUP_LIMIT:
        return _running_total_by_group(rows, key, order_by, weight)
    return _running_total_by_range(rows, key, order_by, weight)


def add_skew_aware_running_total(
    rows: DataFrame, key: str, order_by: str, weight: str
) -> DataFrame:
    """Like `add_running_total` for materialized rows, but size the groups first and range-partition only large ones.

    All other rows are shuffled once.
    """
    hot_keys = StagedTable(
        rows.groupBy(key)
        .count()
        .filter(f"count > {GROUP_LIMIT}")
        .selectExpr(f"{key} AS large_key")
    )
    if not hot_keys.count:
        return _running_total_by_group(rows, key, order_by, weight)
    regular_rows, skewed_rows = (
        rows.join(hot_keys.lookup(), expr(f"{key} <=> large_key"), how)
        for how in ("left_anti", "left_semi")
    )
    small_groups = _running_total_by_group(
        regular_rows, key, order_by, weight
    ).withColumn(f"{key}_id", expr(f"2 * {key}_id"))
    large_groups = _running_total_by_range(
        skewed_rows, key, order_by, weight
    ).withColumn(f"{key}_id", expr(f"2 * {key}_id + 1"))
    return small_groups.unionByName(large_groups)


def _running_total_by_group(
    rows: DataFrame, key: str, order_by: str, weight: str
) -> DataFrame:
    window = f"PARTITION BY {key} ORDER BY {order_by}"
    unbounded_window = (
        f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    with_totals = rows.selectExpr(
        "*",
        f"sum({weight}) OVER ({window} ROWS UNBOUNDED PRECEDING) - {weight} AS {key}_start",
        f"sum({weight}) OVER ({unbounded_window}) AS {key}_total",
        f"row_number() OVER ({window}) - 1 AS place",
    )
    # The window leaves each task's rows totally ordered, so a retried task assigns the same ids.
    return with_totals.selectExpr(
        "* EXCEPT (place)", f"monotonically_increasing_id() - place AS {key}_id"
    )


def _running_total_by_range(
    rows: DataFrame, key: str, order_by: str, weight: str
) -> DataFrame:
    partitioned = stage(
        rows.repartitionByRange(
            _get_shuffle_partitions(rows), key, order_by
        ).selectExpr(
            "*",
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS row_id",
        )
    )
    slice_offsets = (
        partitioned.groupBy(key, "slice")
        .agg(expr(f"sum({weight}) AS slice_length"), expr("min(row_id) AS row_id"))
        .selectExpr(
            key,
            "slice",
            f"sum(slice_length) OVER (PARTITION BY {key} ORDER BY slice) - slice_length AS slice_start",
            f"sum(slice_length) OVER (PARTITION BY {key}) AS {key}_total",
            f"min(row_id) OVER (PARTITION BY {key}) AS {key}_id",
        )
    )
    slice_window = (
        f"PARTITION BY {key}, slice ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    # A shuffle join leaves the rows partitioned by slice, which is what the window below needs.
    return partitioned.join(slice_offsets.hint("merge"), [key, "slice"]).selectExpr(
        *rows.columns,
        f"slice_start + sum({weight}) OVER ({slice_window}) - {weight} AS {key}_start",
        f"{key}_total",
        f"{key}_id",
    )


def add_row_index(rows: DataFrame, order_by: str, name: str) -> DataFrame:
    """Add a consecutive 0-based index column `name`, ordered by the unique column `order_by`."""
    staged = StagedTable(rows.selectExpr("*", "0 AS everything"))
    indexed = add_running_total(staged.rows, "everything", order_by, "1L", staged.count)
    return indexed.selectExpr(*rows.columns, f"everything_start AS {name}")


def repeat_rows(
    rows: DataFrame, count_expr: str, name: str, largest: int | None = None
) -> DataFrame:
    """Repeat each row `count_expr` times, numbering the copies from 0 in column `name`.

    Unless the `largest` count is known to be small, long runs are split into chunks and repartitioned.
    """
    runs = rows.filter(f"{count_expr} BETWEEN 1 AND {GROUP_LIMIT}").selectExpr(
        "*", "0L AS run_start"
    )
    if largest is None or largest > GROUP_LIMIT:
        chunks = rows.filter(f"{count_expr} > {GROUP_LIMIT}").selectExpr(
            "*", f"explode(sequence(0L, {count_expr} - 1, {GROUP_LIMIT}L)) AS run_start"
        )
        runs = runs.union(spread(chunks, "run_start"))
    run_end = f"least(run_start + {GROUP_LIMIT}, {count_expr}) - 1"
    return runs.selectExpr(
        "* EXCEPT (run_start)", f"explode(sequence(run_start, {run_end})) AS {name}"
    )


class Pairing:
    """A skew-aware many-to-many equi-join.

    Group sizes are computed first, so `n_pairs` is known before the join runs, and the stage is
    sized by its output instead of its input. A large group is split into a grid of tiles that go to
    different tasks. `ids` names, for each side, a column that varies within a group.
    """

    def __init__(
        self, left: DataFrame, right: DataFrame, keys: list[str], ids: tuple[str, str]
    ):
        self._left = left
        self._right = right
        self._keys = keys
        self._ids = ids
        tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
            right.selectExpr(*keys, "false")
        )
        self._sizes = tagged_keys.groupBy(*keys).agg(
            expr("count_if(is_left) AS n_left"),
            expr("count_if(NOT is_left) AS n_right"),
        )
        stats = self._sizes.selectExpr(
            "sum(double(n_left) * n_right)",
            "max((n_left + 1D) * (n_right + 1))",
            "sum(n_left)",
            "sum(n_right)",
        ).first()
        self.n_pairs, self._largest, self.n_left, self.n_right = (
            int(value or 0) for value in stats
        )
        self.n_tasks = get_task_count(
            left, self.n_pairs + self.n_left + self.n_right, PAIRS_PER_TASK
        )

    def rows(self) -> DataFrame:
        """Return the joined rows."""
        left, right, keys = self._left, self._right, self._keys
        if self._largest > TILE_SIDE**2:
            left, right, keys = self.tiles(TILE_SIDE, TILE_SIDE)
        left, right = (side.repartition(self.n_tasks, *keys) for side in (left, right))
        return left.join(right.hint("merge"), keys).drop("tile_down", "tile_across")

    def tiles(self, height: int, width: int) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return both tiled inputs and the join keys that match each pair in exactly one tile of about this size."""
        grids = stage(
            self._sizes.filter(f"n_left > {height} OR n_right > {width}").selectExpr(
                *self._keys,
                f"greatest(ceil(n_left / {height}), 1) AS n_down",
                f"greatest(ceil(n_right / {width}), 1) AS n_across",
            )
        )
        left = self._place(self._left, grids, self._ids[0], own="down", other="across")
        right = self._place(
            self._right, grids, self._ids[1], own="across", other="down"
        )
        return left, right, [*self._keys, "tile_down", "tile_across"]

    def _place(
        self, rows: DataFrame, grids: DataFrame, id_col: str, own: str, other: str
    ) -> DataFrame:
        """Hash each row to an index on the `own` axis of its group's grid and replicate it along the `other` axis."""
        return rows.join(grids, self._keys, "left").selectExpr(
            "* EXCEPT (n_down, n_across)",
            f"pmod(xxhash64({id_col}), coalesce(n_{own}, 1)) AS tile_{own}",
            f"explode(sequence(0, coalesce(n_{other}, 1) - 1)) AS tile_{other}",
        )
