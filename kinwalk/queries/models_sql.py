"""Reference SQL for the only `models` query with an exact expected result."""

from kinwalk.queries.sql_parts import EXPORT_CTES

_PROPAGATION_STEPS = ", ".join(
    f"""tags{i} AS MATERIALIZED (
            SELECT tag, category, sum(weight / of_tag) AS weight
            FROM hops JOIN (FROM labels UNION ALL FROM albums{i - 1}) USING (album) GROUP BY ALL),
        albums{i} AS MATERIALIZED (
            SELECT album, category, sum(weight / of_album) AS weight
            FROM hops JOIN tags{i} USING (tag) ANTI JOIN labels USING (album) GROUP BY ALL)"""
    for i in range(1, 11)
)

CATEGORY_PROPAGATION = f"""
    WITH {EXPORT_CTES},
    hops AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY tag) AS of_tag, count(*) OVER (PARTITION BY album) AS of_album
        FROM sets),
    labels AS (SELECT album, category, 1e0 AS weight FROM album_categories WHERE category IS NOT NULL),
    albums0 AS (FROM labels WHERE false), {_PROPAGATION_STEPS},
    best AS (
        SELECT album, min(category) AS category, max(weight) AS weight
        FROM (FROM albums10 QUALIFY weight >= max(weight) OVER (PARTITION BY album) * (1 - 1e-9)) GROUP BY album)
    SELECT album, category, coalesce(weight, 0) AS weight
    FROM (SELECT album FROM sets EXCEPT SELECT album FROM labels) LEFT JOIN best USING (album)
"""
