"""Reference SQL for the `upkeep` queries."""

from kinwalk.queries.sql_parts import (
    EXPORT_CTES,
    STORED_FOREST_CTES,
    LATEST_UPDATES_CTE,
    build_adjacency_ctes,
    draw,
    lists,
    scoring,
    walk,
)

_CURRENT_EDGES = f"""
    {EXPORT_CTES}, {LATEST_UPDATES_CTE},
    current_edges AS (
        SELECT album, unnest(tags) AS tag, update_id FROM winners
        UNION ALL SELECT album, tag, NULL FROM edges ANTI JOIN winners USING (album))
"""

CATALOG_UPSERT = f"""
    WITH {_CURRENT_EDGES} SELECT album, list(tag ORDER BY tag) AS tags, update_id FROM current_edges GROUP BY ALL
"""

EDGE_CHANGES = f"""
    WITH {_CURRENT_EDGES},
    before AS (SELECT album, tag, count(*) AS n FROM edges GROUP BY ALL),
    after AS (SELECT album, tag, count(*) AS n FROM current_edges GROUP BY ALL)
    SELECT album, tag, coalesce(before.n, 0) AS n_old, coalesce(after.n, 0) AS n_new,
           CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'reweighted' END AS change
    FROM before FULL JOIN after USING (album, tag) WHERE n_old <> n_new
"""

MERGE_SCORE_BATCHES = f"WITH {STORED_FOREST_CTES} SELECT src, dst, trees_met, raw, score FROM scores WHERE src < dst"

WITHDRAW_ALBUMS_FROM_LISTS = f"""
    WITH {STORED_FOREST_CTES}, {LATEST_UPDATES_CTE}, gone AS (SELECT album FROM winners WHERE deleted)
    SELECT src, coalesce((list(dst ORDER BY rank) FILTER (album IS NULL))[:10], []) AS neighbors
    FROM ranked LEFT JOIN gone ON album = dst WHERE src NOT IN (FROM gone)
    GROUP BY src HAVING bool_or(album IS NOT NULL AND rank <= 10)
"""

STALE_FOREST_LINKS = f"""
    WITH {EXPORT_CTES}, tagged AS (SELECT album, list(tag) AS tags FROM sets GROUP BY album),
    checked AS (
        SELECT tree, depth, list_has_any(a.tags, b.tags) AS is_valid, depth > 1 AND NOT EXISTS (
            FROM walk_links down WHERE down.tree = l.tree AND down.depth = l.depth - 1 AND down.parent = l.child
        ) AS is_orphan
        FROM walk_links l LEFT JOIN tagged a ON a.album = child LEFT JOIN tagged b ON b.album = parent)
    SELECT tree, depth, count(*) AS n_links, count(*) FILTER (is_valid IS NULL) AS n_gone,
           count(*) FILTER (NOT is_valid) AS n_unlinked, count(*) FILTER (is_valid) AS n_valid,
           count(*) FILTER (is_orphan) AS n_orphans
    FROM checked GROUP BY ALL
"""

REFRESH_SIMILAR_ALBUMS = f"""
    WITH {_CURRENT_EDGES}, {walk("SELECT album, tag FROM current_edges")}, {scoring("links")} {lists(50)}
"""


def _merge_walkers_sql(steps_table: str, walkers_table: str, depth: int) -> str:
    """Build SQL that merges the steps at `depth` into walkers `(tree, node, below)`; `below` is the visit history."""
    return f"""
        SELECT s.tree, parent AS node,
               list_sort(flatten(list(coalesce(below, []) || [{{'at': {depth - 1}, 'seen': child}}]))) AS below
        FROM {steps_table} s LEFT JOIN {walkers_table} w ON w.tree = s.tree AND w.node = child
        WHERE depth = {depth} AND parent IS NOT NULL GROUP BY s.tree, parent
    """


def _repair_level_sql(d: int) -> str:
    return f"""
        picks{d} AS MATERIALIZED (
            SELECT w.*, s.parent AS stored_parent,
                   s.via IS NOT NULL AND album IS NULL AS keeps_via,
                   if(keeps_via, s.via, vias[1 + {draw(42, "via", "w.tree", d, "w.node")} % len(vias)]) AS taken,
                   NOT keeps_via OR tag IS NOT NULL OR w.below <> coalesce(o.below, []) AS redrawn
            FROM new{d - 1} w JOIN forward USING (node) LEFT JOIN old{d - 1} o USING (tree, node)
            LEFT JOIN walk_steps s ON s.tree = w.tree AND s.child = w.node AND s.depth = {d}
            LEFT JOIN (SELECT DISTINCT album FROM changed) ON album = w.node
            LEFT JOIN (SELECT DISTINCT tag FROM changed) ON tag = s.via),
        visits{d} AS (
            SELECT tree, node, seen, count(*) AS n
            FROM (SELECT tree, node, unnest([node] || [visit.seen FOR visit IN below]) AS seen FROM picks{d})
            GROUP BY ALL),
        landings{d} AS (
            SELECT w.tree, w.node, b.node AS landed
            FROM picks{d} w JOIN backward b ON b.via = taken
            LEFT JOIN visits{d} v ON v.tree = w.tree AND v.node = w.node AND v.seen = b.node
            WHERE redrawn AND ({d} = 1 OR b.copy > coalesce(v.n, 0))
            QUALIFY row_number() OVER (PARTITION BY w.tree, w.node ORDER BY b.node) - 1
                = {draw(42, "node", "w.tree", d, "w.node")} % count(*) OVER (PARTITION BY w.tree, w.node)),
        steps{d} AS MATERIALIZED (
            SELECT tree, {d} AS depth, node AS child, taken AS via, if(redrawn, landed, stored_parent) AS parent,
                   redrawn
            FROM picks{d} LEFT JOIN landings{d} USING (tree, node)),
        old{d} AS MATERIALIZED ({_merge_walkers_sql("walk_steps", f"old{d - 1}", d)}),
        new{d} AS MATERIALIZED ({_merge_walkers_sql(f"steps{d}", f"new{d - 1}", d)})
    """


# Replay every walker, tracking its visit history in both the stored (old) and repaired (new) forests.
REPAIR_FOREST = REPAIR_STORED_STEPS = f"""
    WITH {EXPORT_CTES}, {build_adjacency_ctes("SELECT album, tag FROM edges")},
    earlier AS (WITH {EXPORT_CTES.replace("album_tag_lines", "earlier_tag_lines")} FROM edges),
    changed AS MATERIALIZED ((FROM edges EXCEPT ALL FROM earlier) UNION (FROM earlier EXCEPT ALL FROM edges)),
    new0 AS MATERIALIZED (
        SELECT tree, node, []::STRUCT("at" INT, seen VARCHAR)[] AS below
        FROM forward, (SELECT DISTINCT tree FROM walk_steps)),
    old0 AS (FROM new0),
    {", ".join(_repair_level_sql(depth) for depth in range(1, 11))}
    {" UNION ALL ".join(f"FROM steps{depth}" for depth in range(1, 11))}
"""
