"""Build the bipartite album-tag graph, its indexes and its degrees from tag lists.

An *edge table* has one row `(album, tag)` per edge; duplicate rows are separate edges. A *graph* is the
same table oriented to one side: `node` is a vertex being compared and `via` is a vertex on the other side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from kinwalk.functions.tag_lines import (
    SEPARATOR,
    UNTAGGED,
    album_field,
    is_tagged,
    tag_fields,
)
from kinwalk.operators import skew

SIDES = ("album", "tag")


def parse_tag_lists(
    lines: DataFrame, keep_trailing_empty: bool = False, separator: str = SEPARATOR
) -> DataFrame:
    """Add `album` and `tags` columns parsed from the `line` column."""
    return lines.withColumns(
        {
            "album": album_field("line", separator),
            "tags": tag_fields("line", keep_trailing_empty, separator),
        }
    )


def drop_untagged(tag_lists: DataFrame, sentinel: str | None = UNTAGGED) -> DataFrame:
    """Drop tag lists that are empty or start with the sentinel, even if real tags follow it."""
    return tag_lists.filter(is_tagged("tags", sentinel))


def to_edges(tag_lists: DataFrame) -> DataFrame:
    """Explode tag lists into one `(album, tag)` edge per entry."""
    return tag_lists.selectExpr("album", "explode(tags) AS tag")


def parse_valid_tag_lists(lines: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse lines and drop untagged ones. In lenient mode, trailing empty fields and the sentinel count as tags."""
    return drop_untagged(parse_tag_lists(lines, lenient), None if lenient else UNTAGGED)


def parse_edges(lines: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse a text export into an edge table."""
    return to_edges(parse_valid_tag_lists(lines, lenient))


def drop_incomplete_edges(edge_log: DataFrame) -> DataFrame:
    """Drop edges with a null `album` or `tag`."""
    return edge_log.filter("album IS NOT NULL AND tag IS NOT NULL")


def orient(edges: DataFrame, side: str) -> DataFrame:
    """Return the graph `(node, via)` for comparing albums with albums, or tags with tags."""
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES}, not {side!r}")
    other_side = SIDES[1 - SIDES.index(side)]
    return drop_incomplete_edges(edges).selectExpr(
        f"string({side}) AS node", f"string({other_side}) AS via"
    )


def vertices(graph: DataFrame) -> DataFrame:
    """Return the distinct `node` ids."""
    return graph.select("node").distinct()


def degrees(graph: DataFrame) -> DataFrame:
    """Return the `degree` of each `node`, counting duplicate edges."""
    return graph.groupBy("node").agg(expr("count(1) AS degree"))


def compute_degrees_by_side(edges: DataFrame) -> DataFrame:
    """Compute `(side, node, degree, n_vias)` for the vertices of both sides in one pass over the edges."""
    return (
        drop_incomplete_edges(edges)
        .groupBy("album", "tag")
        .count()
        .selectExpr("stack(2, 'album', album, 'tag', tag) AS (side, node)", "count")
        .groupBy("side", "node")
        .agg(expr("sum(count) AS degree"), expr("count(1) AS n_vias"))
    )


def top_n_by_degree(node_degrees: DataFrame, n: int = 100) -> DataFrame:
    """Return the top `n` rows by `degree` as `(rank, node, degree)`, breaking ties by ascending id."""
    top_nodes = node_degrees.orderBy(desc("degree"), "node").limit(n)
    return top_nodes.selectExpr(
        "row_number() OVER (ORDER BY degree DESC, node) AS rank", "node", "degree"
    )


def top_by_degree(graph: DataFrame, n: int = 100) -> DataFrame:
    """Return the `n` most popular nodes, ranked by degree."""
    return top_n_by_degree(degrees(graph), n)


def album_adjacency(tag_lists: DataFrame) -> DataFrame:
    """Build the forward index `(album, tags, degree)` by merging and sorting each album's tag lists."""
    merged = tag_lists.groupBy("album").agg(
        expr("sort_array(flatten(collect_list(tags))) AS tags")
    )
    return merged.selectExpr("album", "tags", "bigint(size(tags)) AS degree")


def inverted_index(edges: DataFrame) -> DataFrame:
    """Build each tag's sorted album list, with one row `(tag, pos, album, occurrence, degree)` per entry.

    Uses rows instead of arrays so that a skewed tag, such as one on a third of all albums, stays distributed.
    """
    pairs = (
        drop_incomplete_edges(edges)
        .groupBy("tag", "album")
        .agg(expr("count(1) AS n_edges"))
    )
    pairs_with_offsets = skew.add_running_total(pairs, "tag", "album", "n_edges")
    return skew.repeat_rows(pairs_with_offsets, "n_edges", "copy").selectExpr(
        "tag",
        "tag_start + copy AS pos",
        "album",
        "copy + 1 AS occurrence",
        "tag_total AS degree",
    )


def graph_counts(tag_lists: DataFrame) -> DataFrame:
    """Return one row with exact counts of non-empty lists, albums, tags, edges and distinct edges."""
    pairs = (
        tag_lists.selectExpr("album", "posexplode(tags) AS (field, tag)")
        .groupBy("album", "tag")
        .agg(expr("count_if(field = 0) AS n_lines"), expr("count(1) AS n_edges"))
    )
    return pairs.selectExpr(
        "coalesce(sum(n_lines), 0) AS n_lines",
        "count(DISTINCT album) AS n_albums",
        "count(DISTINCT tag) AS n_tags",
        "coalesce(sum(n_edges), 0) AS n_edges",
        "count(1) AS n_pairs",
    )
