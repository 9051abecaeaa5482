"""Reference SQL for the `similarity` queries."""

from kinwalk.queries.sql_parts import (
    EXPORT_CTES,
    STORED_FOREST_CTES,
    build_component_ctes,
    lists,
    scoring,
)

FIRST_MEETINGS = (
    f"WITH {STORED_FOREST_CTES} SELECT tree, src, dst, depth, node FROM meetings"
)

SIMILARITY_SCORES = f"WITH {STORED_FOREST_CTES} SELECT src, dst, raw, score FROM scores"

CUMULATIVE_SCORES = (
    f"WITH {scoring(cumulative=True)} SELECT src, dst, raw, score FROM scores"
)

TOP_K_SIMILAR = f"""
    WITH {STORED_FOREST_CTES} SELECT src, rank, dst, score FROM leaves LEFT JOIN (FROM ranked WHERE rank <= 50) USING (src)
"""

ANSWER_SIMILAR_REQUESTS = f"""
    WITH {STORED_FOREST_CTES}
    SELECT request_id, rank, dst, score
    FROM (SELECT DISTINCT * FROM similar_requests) LEFT JOIN ranked ON src = album AND rank <= coalesce(list_size, 50)
"""

_MOST_REQUESTED = """
    SELECT src FROM leaves LEFT JOIN similar_requests ON album = src
    GROUP BY src ORDER BY count(DISTINCT request_id) DESC, src LIMIT 1
"""

SIMILAR_TO_ONE_ALBUM = " UNION ALL ".join(
    f"""(WITH {scoring(cumulative=name == "cumulative")}
        SELECT '{name}' AS scoring, src, rank, dst, score
        FROM ({_MOST_REQUESTED}) LEFT JOIN (FROM ranked WHERE rank <= {k}) USING (src))"""
    for name, k in (("first", 50), ("cumulative", 10))
)

SCORE_GIVEN_PAIRS = f"""
    WITH {STORED_FOREST_CTES}, pairs AS (
        SELECT *, album_a IN (FROM leaves) AND album_b IN (FROM leaves) AS is_known FROM pair_judgments)
    SELECT judgment_id, if(is_known, coalesce(score, 0), NULL) AS score,
           if(is_known, coalesce(trees_met, 0), NULL) AS trees_met
    FROM pairs LEFT JOIN scores ON src = album_a AND dst = album_b
"""

POPULAR_SIMILARITY_MATRIX = f"""
    WITH {EXPORT_CTES}, {STORED_FOREST_CTES}, popular AS (
        SELECT src AS node, (row_number() OVER (ORDER BY count(tag) DESC, src))::INT AS place
        FROM leaves LEFT JOIN edges ON album = src GROUP BY src QUALIFY place <= 100)
    SELECT a.node AS src, b.node AS dst, b.place AS cell, coalesce(score, 0) AS score
    FROM popular a JOIN popular b ON true LEFT JOIN scores s ON s.src = a.node AND s.dst = b.node
"""

WRITE_NEIGHBOR_LISTS = f"""
    WITH {STORED_FOREST_CTES}, top AS (SELECT neighbors, [src] || neighbors AS ids FROM ({lists(10)}))
    SELECT 'csv' AS style, array_to_string(ids, ',') AS line FROM top
    UNION ALL SELECT 'csv_trailing', array_to_string(ids, ',') || if(len(neighbors) = 0, ',', '') FROM top
    UNION ALL SELECT 'list', 'List(' || array_to_string(ids, ', ') || ')' FROM top
"""

SUGGEST_TAGS = f"""
    WITH {EXPORT_CTES}, {STORED_FOREST_CTES}, supported AS (
        SELECT src AS album, tag, sum(weight) AS weight, sum(score) AS support
        FROM ranked JOIN sets ON sets.album = dst WHERE rank <= 10 GROUP BY src, tag)
    SELECT album, (row_number() OVER (PARTITION BY album ORDER BY weight DESC, tag))::INT AS rank, tag, support
    FROM supported ANTI JOIN sets USING (album, tag) QUALIFY rank <= 5
"""

RECOMMEND_FOR_LISTENERS = f"""
    WITH {STORED_FOREST_CTES}, history AS (SELECT DISTINCT listener_id, album FROM taggings WHERE listener_id IS NOT NULL),
    candidates AS (
        SELECT listener_id, dst AS album, sum(weight) AS weight, sum(score) AS affinity
        FROM history JOIN scores ON src = history.album GROUP BY listener_id, dst)
    SELECT listener_id, (row_number() OVER (PARTITION BY listener_id ORDER BY weight DESC, album))::INT AS rank,
           album, affinity
    FROM candidates ANTI JOIN history USING (listener_id, album) QUALIFY rank <= 10
"""

_STRONG_PAIRS = "SELECT src, dst FROM scores, forest WHERE 5 * weight >= unit * n_trees UNION SELECT src, src FROM leaves"

SIMILARITY_CLUSTERS = f"""
    WITH {STORED_FOREST_CTES}, {build_component_ctes(_STRONG_PAIRS)}
    SELECT vertex AS album, label AS first_album, count(*) OVER (PARTITION BY label) AS n_albums FROM labels
"""
