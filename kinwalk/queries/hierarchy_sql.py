"""Reference SQL for the `hierarchy` queries."""

from kinwalk.queries.sql_parts import STORED_FOREST_CTES

MERGE_WALKERS = """
    SELECT l.tree, l.depth, l.parent AS node, list(l.child ORDER BY l.child) AS children, up.parent AS next_node
    FROM walk_links l LEFT JOIN walk_links up ON up.tree = l.tree AND up.depth = l.depth + 1 AND up.child = l.parent
    GROUP BY ALL
"""

_NODES = """
    nodes AS (
        SELECT tree, depth - 1 AS depth, child AS node FROM walk_links
        UNION SELECT tree, depth, parent FROM walk_links)
"""

VISITED_SETS = f"""
    WITH RECURSIVE {_NODES}, below AS (
        SELECT *, depth AS seen_depth, node AS seen FROM nodes WHERE depth >= 1
        UNION ALL
        SELECT b.tree, b.depth, node, seen_depth - 1, child
        FROM below b JOIN walk_links l ON l.tree = b.tree AND l.depth = seen_depth AND l.parent = seen)
    SELECT tree, depth, node, seen, count(*) AS n FROM below GROUP BY ALL
"""

FOREST_SIZES = f"""
    WITH {_NODES}
    SELECT n.tree, count(*) AS n_nodes, count(*) FILTER (n.depth = 0) AS n_leaves,
           count(*) FILTER (parent IS NULL) AS n_roots, count(parent) AS n_links, max(n.depth) AS height
    FROM nodes n LEFT JOIN walk_links up ON up.tree = n.tree AND up.depth = n.depth + 1 AND up.child = n.node
    GROUP BY ALL
"""

ANCESTOR_PATHS = f"WITH {STORED_FOREST_CTES} FROM paths"

SUBTREE_LEAVES = f"""
    WITH {STORED_FOREST_CTES}
    SELECT tree, depth, node, list(leaf ORDER BY leaf) AS leaves, count(*) AS n_leaves FROM paths GROUP BY ALL
"""

FOREST_LOOKUP_INDEX = f"""
    WITH {STORED_FOREST_CTES}, numbered AS (
        SELECT tree, leaf, arg_max(node, depth) AS root, max(depth) AS root_depth, row_number() OVER (
            PARTITION BY tree, root, root_depth ORDER BY list(node ORDER BY depth DESC), leaf) - 1 AS pos
        FROM paths GROUP BY tree, leaf)
    SELECT tree, depth, node, root, root_depth, min(pos) AS first_pos, count(*) AS n_leaves
    FROM (SELECT tree, leaf, depth, node FROM paths UNION ALL SELECT tree, leaf, 0, leaf FROM numbered)
    JOIN numbered USING (tree, leaf) GROUP BY ALL
"""

FOREST_LEVEL_PROFILE = f"""
    WITH {STORED_FOREST_CTES}, nodes AS (SELECT tree, depth, node, is_root, count(*) AS n FROM paths GROUP BY ALL),
    pairs AS (SELECT tree, depth, count(*) AS n_pairs FROM meetings WHERE src < dst GROUP BY ALL)
    SELECT tree, depth, count(*) AS n_walkers, count(*) FILTER (is_root) AS n_roots, sum(n)::BIGINT AS n_leaves,
           max(n) AS widest, coalesce(max(n_pairs), 0) AS n_new_pairs
    FROM nodes LEFT JOIN pairs USING (tree, depth) GROUP BY tree, depth
"""
