"""Reference SQL for the `walks` queries."""

from kinwalk.queries.sql_parts import (
    EXPORT_CTES,
    EDGE_LOG_CTE,
    build_adjacency_ctes,
    draw,
    walk,
)
from kinwalk.queries.walks import FRESH_SEED

RANDOM_STEP = f"""
    WITH {EDGE_LOG_CTE}, {walk("SELECT album, tag FROM log", max_depth=1)} SELECT tree, child, via, parent FROM steps
"""

AVOIDING_STEP = f"""
    WITH RECURSIVE {EXPORT_CTES}, {build_adjacency_ctes("SELECT album, tag FROM edges")},
    roots AS (SELECT DISTINCT tree, depth, parent AS node FROM walk_links l WHERE NOT EXISTS (
        FROM walk_links up WHERE up.tree = l.tree AND up.depth = l.depth + 1 AND up.child = l.parent)),
    below AS (
        SELECT *, depth AS seen_depth, node AS seen FROM roots
        UNION ALL
        SELECT b.tree, b.depth, node, seen_depth - 1, child
        FROM below b JOIN walk_links l ON l.tree = b.tree AND l.depth = seen_depth AND l.parent = seen),
    visits AS (SELECT tree, depth, node, seen, count(*) AS n FROM below GROUP BY ALL),
    picks AS (
        SELECT tree, depth, node, vias[1 + {draw(FRESH_SEED, "via", "tree", "depth + 1", "node")} % len(vias)] AS via
        FROM roots LEFT JOIN forward USING (node)),
    open AS (
        SELECT tree, depth, node, list(seen ORDER BY seen) AS targets
        FROM picks JOIN (SELECT via, node AS seen, copy FROM backward) USING (via)
        LEFT JOIN visits USING (tree, depth, node, seen) WHERE copy > coalesce(n, 0) GROUP BY ALL)
    SELECT picks.*, targets[1 + {draw(FRESH_SEED, "node", "tree", "depth + 1", "node")} % len(targets)] AS target
    FROM picks LEFT JOIN open USING (tree, depth, node)
"""

ALBUM_FOREST = f"WITH {EXPORT_CTES}, {walk('SELECT album, tag FROM edges')} FROM steps"

ALBUM_FOREST_DISTINCT = f"WITH {EDGE_LOG_CTE}, {walk('SELECT album, tag FROM log', distinct_second_hop=True)} FROM steps"

TAG_FOREST = (
    f"WITH {EXPORT_CTES}, {walk('SELECT tag, album FROM edges', 20, 20)} FROM steps"
)
