"""Tests for parsing the export file and building the graph indexes."""

from __future__ import annotations

from collections import Counter

import pytest

from kinwalk.operators import graph
from kinwalk.sources.text import read_lines, read_tag_lists
from tests import brute_force
from tests.compare import assert_rows_equal

# Synthetic, deliberately dirty input lines.
LINES = [
    "a1,t1,t2",
    "a2,t2,t3",
    "a3,-1",
    "a4,-1,t1",
    "a5,t3,-1",
    "a6",
    "a7,",
    "a8,t1,t1",
    "a9,,t2",
    "a1,t4",
    "",
]


@pytest.fixture
def export(tmp_path) -> str:
    (tmp_path / "export.txt").write_text("\n".join(LINES) + "\n")
    return str(tmp_path / "export.txt")


def test_strict_parsing_drops_untagged_lines(spark, export):
    tag_lists_df = graph.drop_untagged(read_tag_lists(spark, export))
    assert_rows_equal(graph.graph_counts(tag_lists_df), [(6, 5, 6, 11, 10)])
    assert_rows_equal(
        graph.album_adjacency(tag_lists_df).drop("degree"),
        [
            ("a1", ["t1", "t2", "t4"]),
            ("a2", ["t2", "t3"]),
            ("a5", ["-1", "t3"]),
            ("a8", ["t1", "t1"]),
            ("a9", ["", "t2"]),
        ],
    )


def test_lenient_parsing_keeps_sentinels_and_trailing_fields(spark, export):
    tag_lists_df = graph.drop_untagged(
        read_tag_lists(spark, export, keep_trailing_empty=True), sentinel=None
    )
    assert_rows_equal(graph.graph_counts(tag_lists_df), [(9, 8, 6, 15, 14)])


def test_fields_are_read_verbatim_with_custom_separator(spark, tmp_path):
    (tmp_path / "piped.txt").write_text(' a |"b,c"|\\|||\n|||\n', encoding="utf-8")
    assert_rows_equal(
        read_tag_lists(spark, str(tmp_path / "piped.txt"), "|"),
        [(" a ", ['"b,c"', "\\"]), ("", [])],
    )


def test_top_by_degree_counts_duplicates_and_breaks_ties_by_id(spark, export):
    edges = graph.parse_edges(read_lines(spark, export))
    assert_rows_equal(
        graph.top_by_degree(graph.orient(edges, "tag"), 3),
        [(1, "t1", 3), (2, "t2", 3), (3, "t3", 2)],
    )
    assert_rows_equal(
        graph.top_by_degree(graph.orient(edges, "album"), 2),
        [(1, "a1", 3), (2, "a2", 2)],
    )


def test_orient_casts_ids_drops_nulls_and_validates_side(spark):
    edges = spark.createDataFrame(
        [(7, "x"), (7, "y"), (None, "z"), (8, None)], "album int, tag string"
    )
    assert_rows_equal(graph.vertices(graph.orient(edges, "album")), [("7",)])
    assert_rows_equal(graph.orient(edges, "tag"), [("x", "7"), ("y", "7")])
    with pytest.raises(ValueError, match="side"):
        graph.orient(edges, "albums")


def test_inverted_index_assigns_positions_for_hub_spanning_multiple_tasks(
    spark, everything_is_large
):
    edges = brute_force.make_skewed_graph(1)
    degrees = Counter(tag for _, tag in edges)
    next_position = Counter()
    edge_counts = Counter()
    expected = []
    for album, tag in sorted(edges):
        edge_counts[album, tag] += 1
        expected.append(
            (tag, next_position[tag], album, edge_counts[album, tag], degrees[tag])
        )
        next_position[tag] += 1
    assert_rows_equal(
        graph.inverted_index(spark.createDataFrame(edges, brute_force.EDGES_SCHEMA)),
        expected,
    )
