"""Reference SQL for the `jobs` queries."""

from __future__ import annotations

from kinwalk.queries.sql_parts import (
    EXPORT_CTES,
    LENIENT_EDGES_CTE,
    EDGE_LOG_CTE,
    STORED_FOREST_CTES,
    lists,
    scoring,
    walk,
)

_ALBUM_CTES = (
    f"{EXPORT_CTES}, {walk('SELECT album, tag FROM edges')}, {scoring('links')}"
)
_PART_EDGES = "SELECT DISTINCT l_partkey::VARCHAR, l_orderkey::VARCHAR FROM lineitem WHERE l_partkey IS NOT NULL"
_MATRIX = """
    WITH popular AS (SELECT node FROM graph GROUP BY node ORDER BY count(*) DESC, node LIMIT 100)
    SELECT a.node AS src, b.node AS dst, coalesce(score, 0) AS score
    FROM popular a JOIN popular b ON true LEFT JOIN scores s ON s.src = a.node AND s.dst = b.node
"""


def _build_tag_ctes(size: int, seed: int) -> str:
    return f"{EXPORT_CTES}, {walk('SELECT tag, album FROM edges', size, size, seed)}, {scoring('links', max_depth=size)}"


def _union_tag_settings(query: str) -> str:
    return " UNION ALL ".join(
        f"(WITH {_build_tag_ctes(size, seed)} SELECT {size} AS n_trees, {size} AS max_depth, * FROM ({query}))"
        for size, seed in ((10, 42), (20, 43))
    )


SIMILAR_TAGS_JOB = _union_tag_settings(lists(50))

POPULAR_TAG_MATRIX_JOB = _union_tag_settings(_MATRIX)

SIMILAR_ALBUMS_JOB = f"WITH {_ALBUM_CTES} {lists(50)}"

SIMILAR_ALBUMS_CUMULATIVE_JOB = f"""
    WITH {LENIENT_EDGES_CTE}, {walk("FROM lenient", distinct_second_hop=True)}, {scoring("links", cumulative=True)}
    {lists(10)}
"""

POPULAR_ALBUM_MATRIX_JOB = f"WITH {_ALBUM_CTES} FROM ({_MATRIX})"

SIMILAR_ALBUMS_FROM_EDGES = f"WITH {EDGE_LOG_CTE}, {walk('SELECT album, tag FROM log')}, {scoring('links')} {lists(50)}"

SIMILAR_TAGS_FROM_EDGES = f"WITH {EDGE_LOG_CTE}, {walk('SELECT tag, album FROM log')}, {scoring('links')} {lists(50)}"

REPLAYABLE_TAGS_FROM_EDGES = f"""
    WITH {EDGE_LOG_CTE}, {walk("SELECT tag, album FROM log")}, {scoring("links")}
    SELECT src, rank, dst, score FROM leaves LEFT JOIN (FROM ranked WHERE rank <= 50) USING (src)
"""

EDGE_TABLE_RELEASE_JOB = f"""
    WITH {EDGE_LOG_CTE}, {walk("SELECT tag, album FROM log", distinct_second_hop=True)}, {scoring("links")},
    popular AS (
        SELECT node, (row_number() OVER (ORDER BY count(*) DESC, node))::INT AS cell
        FROM graph GROUP BY node QUALIFY cell <= 100)
    SELECT a.node AS src, b.node AS dst, b.cell, coalesce(score, 0) AS score
    FROM popular a JOIN popular b ON true LEFT JOIN scores s ON s.src = a.node AND s.dst = b.node
"""

STAGED_ALBUM_JOB = f"""
    WITH {LENIENT_EDGES_CTE}, {walk("FROM lenient", distinct_second_hop=True)}, {scoring("links", cumulative=True)}
    SELECT src, rank, dst, score FROM ranked WHERE rank <= 10
"""

REPLAYABLE_SIMILAR_TAGS = f"WITH {_build_tag_ctes(10, 42)} SELECT src, rank, dst, score FROM ranked WHERE rank <= 50"

REPLAYABLE_SIMILAR_PARTS = f"""
    WITH {walk(_PART_EDGES)}, {scoring("links")}
    SELECT src, rank, dst, score FROM leaves LEFT JOIN (FROM ranked WHERE rank <= 10) USING (src)
"""

RESUME_FOREST_BUILD = (
    f"WITH {EXPORT_CTES}, {walk('SELECT album, tag FROM edges')} FROM links"
)

RESUME_LIST_EXPORT = f"""
    WITH {STORED_FOREST_CTES} SELECT src, array_to_string([src] || neighbors, ',') AS line FROM ({lists(50)})
"""
