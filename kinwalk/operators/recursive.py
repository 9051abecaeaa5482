"""SimRank without sampling: two nodes are similar if their walkers step to similar nodes.

Implements the recursion of Jeh and Widom (KDD 2002) on the transition matrix P: start from S = I, and
iterate S = decay * P * S * P^T, resetting the diagonal to 1. S is dense, so the cost is quadratic in
the number of nodes reachable from the popular set. This is practical for a tag vocabulary and provides
a baseline for the random walks, which should be used for larger graphs.

With d steps remaining, only nodes within distance d can affect a popular pair. Nodes are indexed by
distance, so each step computes only the upper triangle of a shrinking leading submatrix of S.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr

from kinwalk.functions.blocks import BLOCK_SCHEMA, BlockGrid, ProductSpec
from kinwalk.operators.connectivity import find_reachable_nodes
from kinwalk.operators.cooccurrence import step_probabilities
from kinwalk.operators.skew import add_row_index, get_task_count
from kinwalk.sources.scratch import StagedTable

BLOCK_SIDE = 512
BLOCKS_PER_STRIP = 32
# Strips up to this size can stay in task memory for a second product, avoiding a shuffle of both matrices per step.
IN_MEMORY_STRIP_BYTES = 192 << 20
STEPS_PER_PASS = 10


def compute_recursive_similarity(
    hops: DataFrame, popular: DataFrame, decay: float = 0.8, n_steps: int = 10
) -> DataFrame:
    """Return `(src, dst, score)` for pairs of `popular` nodes after `n_steps` iterations. Omitted pairs score 0."""
    reachable = find_reachable_nodes(hops, popular, n_steps).selectExpr(
        "struct(distance, node) AS reach"
    )
    count_measures = {
        f"within_{distance}": f"count_if(distance <= {distance})"
        for distance in range(n_steps + 1)
    }
    node_index = StagedTable(
        add_row_index(reachable, "reach", "number").select("reach.*", "number"),
        **count_measures,
    )
    block_size = math.ceil(
        max(node_index.count, 1) / get_task_count(hops, node_index.count, BLOCK_SIDE)
    )
    grid = BlockGrid(node_index.count, block_size, BLOCKS_PER_STRIP)
    src_index, dst_index = (
        node_index.rows.select("node", "number").toDF(*columns)
        for columns in (("src", "row"), ("dst", "col"))
    )
    reachable_hops = hops.join(node_index.lookup(), "node").selectExpr(
        "number AS node", "via", "to_via", "to_node"
    )
    entries = step_probabilities(reachable_hops).toDF("row", "col", "value")
    transitions = StagedTable(
        _to_strips(entries, grid), n_bytes="coalesce(sum(length(cells)), 0)"
    )

    block_counts = [
        grid.blocks_for(node_index.measures[name]) for name in reversed(count_measures)
    ]
    similarity = StagedTable(
        hops.sparkSession.range(grid.n_blocks).mapInArrow(grid.identity, BLOCK_SCHEMA)
    )
    fits_in_memory = (
        grid.n_blocks <= BLOCKS_PER_STRIP
        and transitions.measures["n_bytes"] <= IN_MEMORY_STRIP_BYTES
    )
    steps_per_pass = STEPS_PER_PASS if fits_in_memory else 1
    for start_step in range(0, n_steps, steps_per_pass):
        submatrix_sizes = block_counts[start_step : start_step + steps_per_pass + 1]
        previous = similarity
        similarity = StagedTable(
            _advance_similarity(
                similarity.rows, transitions.rows, grid, submatrix_sizes, decay
            )
        )
        previous.discard()

    popular_by_block = (
        node_index.rows.join(popular, "node", "left_semi")
        .groupBy(expr(f"int(number DIV {grid.side}) AS block"))
        .agg(collect_list("number"))
    )
    cells = (
        similarity.rows.join(popular_by_block.toDF("i", "rows"), "i")
        .join(popular_by_block.toDF("j", "cols"), "j")
        .mapInArrow(grid.read_cells, "row bigint, col bigint, value double")
    )
    # Mirror the upper triangle so that the result is exactly symmetric.
    return (
        cells.filter("row <= col")
        .selectExpr(
            "explode(array_distinct(array(array(row, col), array(col, row)))) AS cell",
            "value",
        )
        .selectExpr("cell[0] AS row", "cell[1] AS col", "value AS score")
        .join(src_index, "row")
        .join(dst_index, "col")
        .select("src", "dst", "score")
    )


def _advance_similarity(
    similarity: DataFrame,
    transitions: DataFrame,
    grid: BlockGrid,
    submatrix_sizes: list[int],
    decay: float,
) -> DataFrame:
    """Iterate S over leading submatrices of the given sizes in blocks. Multiple steps require P to be one strip high."""
    intermediate = _multiply_transposed(
        transitions,
        _mirror_upper_triangle(similarity),
        grid,
        ProductSpec(submatrix_sizes[1], submatrix_sizes[0]),
    )
    for size, next_size in pairwise(submatrix_sizes[1:]):
        fused_multiply = partial(grid.finish_and_move, decay=decay, n_down=next_size)
        intermediate = _multiply_transposed(
            transitions,
            intermediate.selectExpr("*", "false AS flipped"),
            grid,
            ProductSpec(size, size),
            fused_multiply,
        )
    final_spec = ProductSpec(submatrix_sizes[-1], submatrix_sizes[-1], decay)
    return _multiply_transposed(
        transitions, intermediate.selectExpr("*", "false AS flipped"), grid, final_spec
    )


def _to_strips(entries: DataFrame, grid: BlockGrid) -> DataFrame:
    keyed_entries = entries.selectExpr(
        "*", f"int(row DIV {grid.strip_height}) AS i", f"int(col DIV {grid.side}) AS j"
    )
    return keyed_entries.groupBy("i", "j").applyInArrow(
        lambda strip: grid.pack_strip(strip), BLOCK_SCHEMA
    )


def _mirror_upper_triangle(upper: DataFrame) -> DataFrame:
    """Expand an upper triangle into a full symmetric block matrix. `flipped` blocks must be read transposed."""
    mirrored = upper.selectExpr(
        "stack(2, i, j, false, j, i, true) AS (i, j, flipped)", "cells"
    )
    return mirrored.filter("i <> j OR NOT flipped")


def _multiply_transposed(
    left: DataFrame,
    right: DataFrame,
    grid: BlockGrid,
    product: ProductSpec,
    multiply: Callable | None = None,
) -> DataFrame:
    """Compute the blocks of `left * right^T` specified by `product`, omitting all-zero blocks.

    `left` is stored as strips and `right` as blocks.
    """
    n_strips = math.ceil(product.n_down / grid.blocks_per_strip)
    # Replicate each factor directly to the products that use it, so only one shuffle is needed.
    left_factors = left.selectExpr(
        "i", f"explode(sequence(0, {product.n_across - 1}))", "2 * j", "false", "cells"
    )
    right_factors = right.selectExpr(
        f"explode(sequence(0, {n_strips - 1}))", "i", "2 * j + 1", "flipped", "cells"
    )
    factors = (
        left_factors.union(right_factors)
        .toDF("i", "j", "turn", "flipped", "cells")
        .filter(f"i < {n_strips} AND j < {product.n_across}")
    )
    if product.is_similarity:
        factors = factors.filter(f"i * {grid.blocks_per_strip} <= j")
    return (
        factors.repartitionById(
            n_strips * product.n_across, expr(f"i * {product.n_across} + j")
        )
        .sortWithinPartitions("i", "j", "turn")
        .mapInArrow(
            partial(multiply or grid.sum_products, product=product), BLOCK_SCHEMA
        )
    )
