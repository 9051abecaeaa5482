"""Reference SQL for the final results of the `streams` queries."""

from kinwalk.queries.sql_parts import (
    EXPORT_CTES,
    EDGE_LOG_CTE,
    STORED_FOREST_CTES,
    LATEST_UPDATES_CTE,
)

STREAM_LINE_INGEST = (
    f"WITH {EXPORT_CTES} SELECT album, tag, count(*) AS n_edges FROM edges GROUP BY ALL"
)

STREAM_CATALOG_UPSERT = f"WITH {LATEST_UPDATES_CTE} FROM winners"

STREAM_EDGE_TABLE = f"""
    WITH {EDGE_LOG_CTE}
    SELECT album, tag, count(DISTINCT tagging_id) AS n_events, min(tagged_at) AS first_at, max(tagged_at) AS last_at
    FROM log GROUP BY ALL
"""

STREAM_DAILY_POPULAR_TAGS = f"""
    WITH {EDGE_LOG_CTE}, counts AS (
        SELECT make_timestamp(epoch_us(tagged_at))::DATE AS day, tag, count(DISTINCT tagging_id) AS n_events
        FROM log WHERE epoch_us(received_at) - epoch_us(tagged_at) <= 86400000000 GROUP BY ALL)
    SELECT day, (row_number() OVER (PARTITION BY day ORDER BY n_events DESC, tag))::INT AS rank, tag, n_events
    FROM counts QUALIFY rank <= 100
"""

STREAM_TAG_COOCCURRENCE = f"""
    WITH {EDGE_LOG_CTE}, sets AS (SELECT DISTINCT album, tag FROM log)
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_albums
    FROM sets a JOIN sets b USING (album) WHERE a.tag < b.tag GROUP BY ALL
"""

STREAM_SIMILAR_REQUESTS = f"""
    WITH {STORED_FOREST_CTES}, everyone AS (SELECT src, list(dst ORDER BY rank) AS met FROM ranked GROUP BY src)
    SELECT request_id,
           CASE WHEN album IS NULL OR list_size < 1 THEN 'invalid'
                WHEN leaves.src IS NOT NULL THEN 'ok' ELSE 'unknown' END AS status,
           coalesce(if(status = 'ok', met[:coalesce(list_size, 50)], NULL), []) AS neighbors
    FROM (SELECT DISTINCT * FROM similar_requests)
    LEFT JOIN leaves ON leaves.src = album LEFT JOIN everyone ON everyone.src = album
"""
