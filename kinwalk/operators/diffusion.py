"""Exact multi-channel graph diffusion, in time linear in the number of edges.

A *mass table* has rows `(vertex, band, mass)`, where `mass` is an array of `BAND_WIDTH` channels. Storing
one row per band instead of per channel reduces the shuffled row count by that factor and keeps the
aggregation in generated code regardless of the number of channels.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinwalk.operators.cooccurrence import hop_chances
from kinwalk.operators.graph import orient
from kinwalk.operators.skew import Pairing, add_row_index, prepare_for_skew_join
from kinwalk.sources.scratch import StagedTable, iterate, stage

BAND_WIDTH = 20
# Only try to precompute two-hop edges if the join produces at most this many pairs per edge.
FOLD_LIMIT = 32


def unit_masses(df: DataFrame, width: int = BAND_WIDTH) -> DataFrame:
    """One-hot encode `(vertex, channel)` rows as a mass table."""
    one_hot_sql = ", ".join(f"double(channel % {width} = {i})" for i in range(width))
    return df.selectExpr(
        "vertex", f"int(channel DIV {width}) AS band", f"array({one_hot_sql}) AS mass"
    )


def explode_channels(masses: DataFrame) -> DataFrame:
    """Explode a mass table into `(vertex, channel, mass)` rows."""
    return masses.selectExpr(
        "vertex", "band * size(mass) AS base", "posexplode(mass) AS (slot, mass)"
    ).selectExpr("vertex", "base + slot AS channel", "mass")


def compute_flows(masses: DataFrame, edges: DataFrame) -> DataFrame:
    """Join a mass table to `edges(origin, vertex, share)` and return flows as `(vertex, band, mass, share)`."""
    return edges.join(masses.withColumnRenamed("vertex", "origin"), "origin").drop(
        "origin"
    )


def aggregate_flows(inflows: DataFrame, width: int = BAND_WIDTH) -> DataFrame:
    """Sum flows, weighted by `share`, into a mass table."""
    sums_sql = ", ".join(f"sum(mass[{i}] * share)" for i in range(width))
    return inflows.groupBy("vertex", "band").agg(expr(f"array({sums_sql}) AS mass"))


def make_two_hop_propagator(
    first_hop: DataFrame, second_hop: DataFrame, width: int = BAND_WIDTH
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that computes a mass table's flows along the `first_hop` and then the `second_hop` edges."""
    pairing = Pairing(
        first_hop.selectExpr("vertex AS via", "origin", "share AS before"),
        second_hop.selectExpr("origin AS via", "vertex", "share AS after"),
        keys=["via"],
        ids=("origin", "vertex"),
    )
    if pairing.n_pairs <= FOLD_LIMIT * pairing.n_left:
        two_hop_edges = StagedTable(
            pairing.rows()
            .groupBy("origin", "vertex")
            .agg(expr("sum(before * after) AS share"))
        )
        if two_hop_edges.count <= 2 * (pairing.n_left + pairing.n_right):
            return lambda masses: compute_flows(masses, two_hop_edges.rows)
    return lambda masses: compute_flows(
        prepare_for_skew_join(
            aggregate_flows(compute_flows(masses, first_hop), width), "vertex"
        ),
        second_hop,
    )


def random_walk_with_restart(
    transitions: DataFrame,
    sources: DataFrame,
    decay: float = 0.8,
    n_steps: int = 10,
    min_mass: float = 0.001,
) -> DataFrame:
    """Return the distribution `(src, dst, mass)` of a random walk with restart from `src` after `n_steps` steps.

    `transitions` comes from `hop_chances`, and `sources` holds popular nodes as `(rank, node)`. At each step the
    walk continues with probability `decay`. `min_mass` filters only the final result, not intermediate steps.
    """
    sources = stage(sources.selectExpr("node AS vertex", "rank - 1 AS channel"))
    to_vias = transitions.selectExpr(
        "node AS origin", "via AS vertex", "to_via AS share"
    )
    to_nodes = transitions.selectExpr(
        "via AS origin", "node AS vertex", f"{decay}D * to_node AS share"
    )
    restart_flows = unit_masses(sources).selectExpr("*", f"1 - {decay}D AS share")
    propagate = make_two_hop_propagator(to_vias, to_nodes)
    final_masses = iterate(
        lambda masses: aggregate_flows(propagate(masses).unionByName(restart_flows)),
        unit_masses(sources),
        n_steps,
    )
    return (
        explode_channels(final_masses)
        .filter(f"mass >= {min_mass}D AND mass > 0")
        .join(sources.withColumnRenamed("vertex", "src"), "channel")
        .selectExpr("src", "vertex AS dst", "mass")
    )


def propagate_categories(
    album_tags: DataFrame, labels: DataFrame, n_steps: int = 10
) -> DataFrame:
    """Propagate `labels(album, category)` and return `(album, category, weight)` for each unlabelled, tagged album.

    At each step, tags take the mean weights of their albums and unlabelled albums take the mean of their tags.
    Labelled albums are clamped to weight 1 for their category. Weights within a relative tolerance of 1e-9 of
    the maximum are tied, and ties are broken by category order. The category is null if no label reaches the album.
    """
    transitions = hop_chances(orient(album_tags, "album"))
    labels = labels.filter("category IS NOT NULL")
    categories = StagedTable(
        add_row_index(labels.select("category").distinct(), "category", "channel")
    )
    width = max(min(categories.count, BAND_WIDTH), 1)
    label_masses = unit_masses(
        labels.join(categories.rows, "category").withColumnRenamed("album", "vertex"),
        width,
    )
    to_tags_exprs = ["node AS origin", "via AS vertex", "to_node AS share"]
    initial_masses = stage(
        aggregate_flows(
            compute_flows(label_masses, transitions.selectExpr(*to_tags_exprs)), width
        )
    )

    # Iterate on the tag weights: a constant term from the labels plus the contribution of unlabelled albums.
    unlabelled_transitions = stage(
        transitions.join(labels.selectExpr("album AS node"), "node", "left_anti")
    )
    to_albums = unlabelled_transitions.selectExpr(
        "via AS origin", "node AS vertex", "to_via AS share"
    )
    propagate = make_two_hop_propagator(
        to_albums, unlabelled_transitions.selectExpr(*to_tags_exprs), width
    )
    label_flows = initial_masses.selectExpr("*", "1D AS share")
    final_masses = iterate(
        lambda masses: aggregate_flows(
            propagate(masses).unionByName(label_flows), width
        ),
        initial_masses,
        n_steps - 1,
    )

    weights = explode_channels(
        aggregate_flows(compute_flows(final_masses, to_albums), width)
    ).filter("mass > 0")
    top_categories = (
        weights.selectExpr("*", "max(mass) OVER (PARTITION BY vertex) AS weight")
        .filter("mass >= weight * (1 - 1e-9)")
        .groupBy("vertex", "weight")
        .agg(expr("min(channel) AS channel"))
        .join(categories.rows, "channel")
    )
    return (
        to_albums.select("vertex")
        .distinct()
        .join(top_categories, "vertex", "left")
        .selectExpr("vertex AS album", "category", "coalesce(weight, 0D) AS weight")
    )
