"""Common table expressions shared by the `*_sql` modules.

Those modules state each query once more in DuckDB's SQL, as plainly as possible and with no regard
for scale. The tests compare the two; the library itself never runs them.
"""

from __future__ import annotations

# kept(album, tags), edges(album, tag) and sets(album, tag) of the export.
EXPORT_CTES = """
    kept AS MATERIALIZED (
        SELECT fields[1] AS album, fields[2:] AS tags
        FROM (SELECT string_split(rtrim(line, ','), ',') AS fields FROM album_tag_lines)
        WHERE len(fields) > 1 AND fields[2] <> '-1'),
    edges AS MATERIALIZED (SELECT album, unnest(tags) AS tag FROM kept),
    sets AS MATERIALIZED (SELECT DISTINCT album, tag FROM edges)
"""

LENIENT_EDGES_CTE = """
    lenient AS (SELECT string_split(line, ',')[1] AS album, unnest(string_split(line, ',')[2:]) AS tag
                FROM album_tag_lines)
"""

EDGE_LOG_CTE = (
    "log AS (SELECT * FROM taggings WHERE album IS NOT NULL AND tag IS NOT NULL)"
)

LATEST_UPDATES_CTE = """
    winners AS (
        SELECT fields[1] AS album, update_id, changed_at, len(fields) < 2 OR fields[2] = '-1' AS deleted,
               if(deleted, [], fields[2:]) AS tags
        FROM (SELECT *, string_split(rtrim(line, ','), ',') AS fields FROM album_tag_updates WHERE line <> '')
        QUALIFY row_number() OVER (PARTITION BY album ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1)
"""

# popular(tag), its ordered pairs cells(src, dst), and the step matrix p(src, dst, probability).
TAG_STEP_CTES = f"""
    {EXPORT_CTES},
    popular AS (SELECT tag FROM edges GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 100),
    cells AS (SELECT a.tag AS src, b.tag AS dst FROM popular a, popular b),
    hops AS (SELECT *, count(*) OVER (PARTITION BY tag) AS of_tag, count(*) OVER (PARTITION BY album) AS of_album
             FROM edges),
    p AS MATERIALIZED (
        SELECT a.tag AS src, b.tag AS dst, sum(1 / a.of_tag / a.of_album) AS probability
        FROM hops a JOIN hops b USING (album) GROUP BY ALL)
"""


def draw(seed: int, hop: str, tree: str, depth: str | int, node: str) -> str:
    return f"('0x' || md5(concat_ws('|', {seed}, {tree}, {depth}, '{hop}', {node}))[:15])::BIGINT"


def build_adjacency_ctes(graph: str, distinct_second_hop: bool = False) -> str:
    """`forward(node, vias)` and `backward(via, node, copy)` of the query `graph(node, via)`."""
    return f"""
        graph(node, via) AS MATERIALIZED ({graph}),
        forward AS MATERIALIZED (SELECT node, list(via ORDER BY via) AS vias FROM graph GROUP BY node),
        backward AS MATERIALIZED (
            SELECT via, node, row_number() OVER (PARTITION BY via, node) AS copy FROM graph
            QUALIFY copy = 1 OR NOT {distinct_second_hop})
    """


def walk(
    graph: str,
    n_trees: int = 10,
    max_depth: int = 10,
    seed: int = 42,
    distinct_second_hop: bool = False,
) -> str:
    """`steps` and `links` of a forest, each step taken by listing what is left of the via's edges."""
    levels = [
        build_adjacency_ctes(graph, distinct_second_hop),
        f"visits0 AS (SELECT tree::INT AS tree, node, node AS seen, 1 AS n FROM forward, range({n_trees}) t(tree))",
    ]
    for d in range(1, max_depth + 1):
        levels.append(f"""
            picks{d} AS MATERIALIZED (
                SELECT tree, node, vias[1 + {draw(seed, "via", "tree", d, "node")} % len(vias)] AS via
                FROM visits{d - 1} JOIN forward USING (node) WHERE seen = node),
            landings{d} AS (
                SELECT w.tree, w.node, b.node AS parent
                FROM picks{d} w JOIN backward b USING (via)
                LEFT JOIN visits{d - 1} v ON v.tree = w.tree AND v.node = w.node AND v.seen = b.node
                WHERE {d} = 1 OR b.copy > coalesce(v.n, 0)
                QUALIFY row_number() OVER (PARTITION BY w.tree, w.node ORDER BY b.node) - 1
                    = {draw(seed, "node", "w.tree", d, "w.node")} % count(*) OVER (PARTITION BY w.tree, w.node)),
            steps{d} AS MATERIALIZED (
                SELECT tree, {d} AS depth, node AS child, via, parent
                FROM picks{d} LEFT JOIN landings{d} USING (tree, node)),
            visits{d} AS MATERIALIZED (
                SELECT tree, parent AS node, seen, sum(n) AS n FROM (
                    SELECT v.tree, parent, seen, n FROM visits{d - 1} v
                    JOIN steps{d} s ON s.tree = v.tree AND s.child = v.node
                    UNION ALL SELECT DISTINCT tree, parent, parent, 1 FROM steps{d})
                WHERE parent IS NOT NULL GROUP BY ALL)
        """)
    every_depth = " UNION ALL ".join(f"FROM steps{d}" for d in range(1, max_depth + 1))
    links = "links AS MATERIALIZED (SELECT tree, depth, child, parent FROM steps WHERE parent IS NOT NULL)"
    return ", ".join([*levels, f"steps AS ({every_depth})", links])


def scoring(
    links: str = "walk_links",
    percent: int = 80,
    cumulative: bool = False,
    max_depth: int = 10,
) -> str:
    """`leaves`, `paths`, `meetings`, `scores` and `ranked` of a link table, with exact whole weights."""
    credits = [
        (percent // 10) ** d * 10 ** (max_depth - d) for d in range(1, max_depth + 1)
    ]
    return f"""
        leaves AS (SELECT DISTINCT child AS src FROM {links} WHERE depth = 1),
        paths AS MATERIALIZED (
            WITH RECURSIVE climb AS (
                SELECT tree, child AS leaf, depth, parent AS node, child FROM {links} WHERE depth = 1
                UNION ALL
                SELECT l.tree, leaf, l.depth, l.parent, l.child
                FROM climb c JOIN {links} l ON l.tree = c.tree AND l.depth = c.depth + 1 AND l.child = c.node)
            SELECT *, depth = max(depth) OVER (PARTITION BY tree, leaf) AS is_root FROM climb),
        meetings AS MATERIALIZED (
            SELECT tree, a.leaf AS src, b.leaf AS dst, depth, node, ({credits}::HUGEINT[])[depth] AS credit
            FROM paths a JOIN paths b USING (tree, depth, node) WHERE {cumulative} OR a.child <> b.child),
        forest AS (SELECT count(DISTINCT tree) AS n_trees, 1e{max_depth} AS unit FROM {links}),
        scores AS MATERIALIZED (
            SELECT src, dst, sum(credit) AS weight, count(*)::INT AS trees_met, min(depth) AS min_depth,
                   weight / any_value(unit) AS raw, raw / any_value(n_trees) AS score
            FROM meetings, forest GROUP BY src, dst),
        ranked AS (SELECT *, (row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst))::INT AS rank
                   FROM scores)
    """


def lists(k: int) -> str:
    """A query for `(src, neighbors, scores)` on top of `scoring`."""
    return f"""
        SELECT src, coalesce(neighbors, []) AS neighbors, coalesce(scores, []) AS scores
        FROM leaves LEFT JOIN (
            SELECT src, list(dst ORDER BY rank) AS neighbors, list(score ORDER BY rank) AS scores
            FROM ranked WHERE rank <= {k} GROUP BY src) USING (src)
    """


def build_component_ctes(links: str) -> str:
    """`labels(vertex, label)`: the smallest vertex connected to each end of the query `links(a, b)`."""
    return f"""
        ties(a, b) AS MATERIALIZED ({links}),
        both_ways AS MATERIALIZED (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
        labels AS (
            WITH RECURSIVE spread(vertex, label) USING KEY (vertex) AS (
                SELECT DISTINCT a, a FROM both_ways
                UNION ALL
                SELECT b, min(s.label) FROM spread s JOIN both_ways ON a = s.vertex
                JOIN recurring.spread known ON known.vertex = b WHERE s.label < known.label GROUP BY b)
            FROM spread)
    """


STORED_FOREST_CTES = scoring()
