"""Reference SQL for the `graph` queries."""

from kinwalk.queries.sql_parts import (
    EXPORT_CTES,
    LENIENT_EDGES_CTE,
    EDGE_LOG_CTE,
    build_component_ctes,
)

READ_TAG_LISTS = """
    SELECT string_split(line, ',')[1] AS album, string_split(rtrim(line, ','), ',')[2:] AS tags,
           string_split(line, ',')[2:] AS all_tags
    FROM album_tag_lines
"""

VALIDATE_TAG_LINES = """
    WITH parsed AS (
        SELECT line_id, string_split(line, ',')[1] AS album, string_split(rtrim(line, ','), ',')[2:] AS tags,
               CASE WHEN len(tags) = 0 THEN 'no_tags' WHEN tags[1] = '-1' THEN 'untagged' ELSE 'kept' END AS status
        FROM album_tag_lines)
    SELECT line_id, status, len(tags)::INT AS n_tags, len([t FOR t IN tags IF t = ''])::INT AS n_empty,
           (len(tags) - len(list_distinct(tags)))::INT AS n_repeats,
           status = 'kept' AND count(*) OVER (PARTITION BY album, status) > 1 AS album_repeated
    FROM parsed
"""

ALBUM_TAG_EDGES = f"WITH {EXPORT_CTES} FROM edges"

ALBUM_ADJACENCY = f"""
    WITH {EXPORT_CTES} SELECT album, list(tag ORDER BY tag) AS tags, count(*) AS degree FROM edges GROUP BY album
"""

TAG_INVERTED_INDEX = f"""
    WITH {EDGE_LOG_CTE}, entries AS (SELECT tag, album, row_number() OVER (PARTITION BY tag, album) AS occurrence FROM log)
    SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY album, occurrence) - 1 AS pos, album, occurrence,
           count(*) OVER (PARTITION BY tag) AS degree
    FROM entries
"""

_COUNTS = """
    count(DISTINCT album) AS n_albums, count(DISTINCT tag) AS n_tags, count(*) AS n_edges,
    count(DISTINCT (album, tag)) AS n_pairs
"""

GRAPH_COUNTS = f"""
    WITH {EXPORT_CTES}, {LENIENT_EDGES_CTE}
    SELECT 'strict' AS reading, (SELECT count(*) FROM kept) AS n_lines, {_COUNTS} FROM edges
    UNION ALL
    SELECT 'lenient', (SELECT count(*) FROM album_tag_lines WHERE contains(line, ',')), {_COUNTS} FROM lenient
"""

VERTEX_DEGREES = f"""
    WITH {EDGE_LOG_CTE}
    SELECT 'album' AS side, album AS node, count(*) AS degree, count(DISTINCT tag) AS n_vias FROM log GROUP BY ALL
    UNION ALL SELECT 'tag', tag, count(*), count(DISTINCT album) FROM log GROUP BY ALL
"""

TOP_BY_DEGREE = f"""
    WITH {EXPORT_CTES}, ends AS (SELECT 'album' AS side, album AS node FROM edges UNION ALL SELECT 'tag', tag FROM edges)
    SELECT side, (row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, node))::INT AS rank, node,
           count(*) AS degree
    FROM ends GROUP BY side, node QUALIFY rank <= 100
"""

_SORTED_SETS = (
    "sorted AS (SELECT album, list(tag ORDER BY tag) AS tags FROM sets GROUP BY album)"
)

IDENTICAL_TAG_SETS = f"""
    WITH {EXPORT_CTES}, {_SORTED_SETS}
    SELECT album, min(album) OVER same AS first_album, count(*) OVER same AS n_albums, len(tags) AS n_tags
    FROM sorted WINDOW same AS (PARTITION BY tags) QUALIFY n_albums > 1
"""

NEAR_DUPLICATE_TAG_SETS = f"""
    WITH {EXPORT_CTES}, {_SORTED_SETS},
    members AS (SELECT min(album) AS album, len(tags) AS n, unnest(tags) AS tag FROM sorted GROUP BY tags)
    SELECT a.album AS album_a, b.album AS album_b, count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM members a JOIN members b USING (tag) WHERE a.album < b.album
    GROUP BY a.album, b.album, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
"""

GRAPH_COMPONENTS = f"""
    WITH {EXPORT_CTES}, {build_component_ctes("SELECT 'a' || album, 't' || tag FROM sets")}
    SELECT if(vertex[1] = 'a', 'album', 'tag') AS side, substr(vertex, 2) AS node, substr(label, 2) AS component,
           count(*) FILTER (side = 'album') OVER part AS n_albums, count(*) FILTER (side = 'tag') OVER part AS n_tags
    FROM labels WINDOW part AS (PARTITION BY label)
"""

DENSE_CORE = f"""
    WITH RECURSIVE {EXPORT_CTES},
    peeled(pass, album, tag, is_final) AS (
        SELECT 0, album, tag, false FROM sets
        UNION ALL
        SELECT pass + 1, album, tag, bool_and(stays) OVER () FROM (
            SELECT *, least(count(*) OVER (PARTITION BY album), count(*) OVER (PARTITION BY tag)) >= 3 AS stays
            FROM peeled WHERE NOT is_final)
        QUALIFY stays)
    SELECT 'album' AS side, album AS node, count(*) AS core_degree FROM peeled WHERE is_final GROUP BY ALL
    UNION ALL SELECT 'tag', tag, count(*) FROM peeled WHERE is_final GROUP BY ALL
"""
