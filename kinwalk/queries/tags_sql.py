"""Reference SQL for the `tags` queries."""

from kinwalk.queries.sql_parts import EXPORT_CTES, TAG_STEP_CTES

TAG_COOCCURRENCE = f"""
    WITH {EXPORT_CTES}, sized AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM sets),
    pairs AS (
        SELECT a.tag AS src, b.tag AS dst, count(*) AS n_shared, n_shared / (a.n + b.n - n_shared) AS jaccard
        FROM sized a JOIN sized b USING (album) WHERE a.tag <> b.tag GROUP BY a.tag, b.tag, a.n, b.n)
    SELECT src, (row_number() OVER (PARTITION BY src ORDER BY jaccard DESC, dst))::INT AS rank, dst, n_shared, jaccard
    FROM pairs QUALIFY rank <= 50
"""

TAG_STEP_PROBABILITIES = f"WITH {TAG_STEP_CTES} FROM p"

EXPECTED_FIRST_STEP_MATRIX = f"""
    WITH {TAG_STEP_CTES}, out AS (FROM p WHERE src IN (FROM popular)),
    together AS (
        SELECT a.src, b.src AS dst, 0.8 * sum(a.probability * b.probability) AS score
        FROM out a JOIN out b ON a.dst = b.dst AND a.src <> b.src GROUP BY a.src, b.src)
    SELECT src, dst, coalesce(score, 0) AS score FROM cells LEFT JOIN together USING (src, dst)
"""

_SIMILARITY_STEPS = ", ".join(
    f"""half{i} AS MATERIALIZED (
            SELECT p.src, s.dst, sum(probability * score) AS score
            FROM p JOIN s{i - 1} s ON s.src = p.dst GROUP BY ALL),
        s{i} AS MATERIALIZED (
            SELECT h.src, p.src AS dst, 0.8 * sum(probability * score) AS score
            FROM half{i} h JOIN p ON p.dst = h.dst AND p.src <> h.src GROUP BY h.src, p.src UNION ALL FROM s0)"""
    for i in range(1, 11)
)

RECURSIVE_TAG_SIMILARITY = f"""
    WITH {TAG_STEP_CTES}, s0 AS (SELECT DISTINCT src, src AS dst, 1e0 AS score FROM p), {_SIMILARITY_STEPS}
    SELECT src, dst, coalesce(score, 0) AS score FROM cells LEFT JOIN s10 USING (src, dst)
"""

_RESTART_STEPS = ", ".join(f"""m{i} AS MATERIALIZED (
            SELECT src, dst, sum(mass) AS mass FROM (
                SELECT m.src, p.dst, 0.8 * mass * probability AS mass FROM m{i - 1} m JOIN p ON p.src = m.dst
                UNION ALL SELECT tag, tag, 0.2 FROM popular)
            GROUP BY ALL)""" for i in range(1, 11))

TAG_WALK_WITH_RESTART = f"""
    WITH {TAG_STEP_CTES}, m0 AS (SELECT tag AS src, tag AS dst, 1e0 AS mass FROM popular), {_RESTART_STEPS}
    FROM m10 WHERE mass >= 0.001
"""
