"""Reference SQL for the `quality` queries."""

from kinwalk.queries.sql_parts import EXPORT_CTES, STORED_FOREST_CTES, scoring

EXPLAIN_NEIGHBORS = f"""
    WITH {EXPORT_CTES}, {STORED_FOREST_CTES}, tagged AS (SELECT album, list(tag) AS tags FROM sets GROUP BY album)
    SELECT src, rank, dst, trees_met, min_depth,
           list_sort(list_intersect(coalesce(a.tags, []), coalesce(b.tags, []))) AS shared_tags
    FROM ranked LEFT JOIN tagged a ON a.album = src LEFT JOIN tagged b ON b.album = dst WHERE rank <= 10
"""

SCORE_STANDARD_ERRORS = f"""
    WITH {STORED_FOREST_CTES}, trials AS (FROM ranked, (SELECT DISTINCT tree FROM walk_links), forest WHERE rank <= 10)
    SELECT src, rank, dst, score, stddev_samp(coalesce(credit, 0) / unit) / sqrt(count(*)) AS std_error
    FROM trials LEFT JOIN meetings USING (tree, src, dst) GROUP BY ALL
"""

LIST_STABILITY = f"""
    WITH {STORED_FOREST_CTES}, halves AS (
        SELECT tree % 2 = 0 AS is_even, src, dst FROM meetings GROUP BY is_even, src, dst
        QUALIFY row_number() OVER (PARTITION BY is_even, src ORDER BY sum(credit) DESC, dst) <= 10)
    SELECT src, count(*) FILTER (is_even)::INT AS n_even, count(*) FILTER (NOT is_even)::INT AS n_odd,
           (count(dst) - count(DISTINCT dst))::INT AS n_common, n_common / nullif(count(DISTINCT dst), 0) AS overlap
    FROM leaves LEFT JOIN halves USING (src) GROUP BY src
"""

FOREST_BUDGET_SWEEP = f"""
    WITH {STORED_FOREST_CTES},
    settings AS (FROM (VALUES (2), (5), (10)) t(n_trees), (VALUES (1), (5), (10)) d(max_depth)),
    places AS (SELECT tree, row_number() OVER (ORDER BY tree) AS place FROM walk_links GROUP BY tree),
    pairs AS (
        SELECT n_trees, max_depth, src, dst,
               row_number() OVER (PARTITION BY n_trees, max_depth, src ORDER BY sum(credit) DESC, dst) AS own_rank
        FROM meetings JOIN places USING (tree) JOIN settings ON place <= n_trees AND depth <= max_depth
        GROUP BY n_trees, max_depth, src, dst)
    SELECT n_trees, max_depth, count(src) AS n_pairs, count(DISTINCT src) AS n_covered,
           count(*) FILTER (own_rank <= 10 AND rank <= 10)
               / (SELECT nullif(count(*), 0) FROM ranked WHERE rank <= 10) AS recall
    FROM settings LEFT JOIN pairs USING (n_trees, max_depth) LEFT JOIN ranked USING (src, dst)
    GROUP BY n_trees, max_depth
"""

DECAY_SWEEP = " UNION ALL ".join(
    f"""(WITH {scoring(percent=percent)}
         SELECT {percent} AS decay_percent, src, rank, dst, score FROM ranked WHERE rank <= 10)"""
    for percent in (60, 80, 90)
)

JUDGED_LIST_QUALITY = f"""
    WITH {STORED_FOREST_CTES}, verdicts AS (
        SELECT least(album_a, album_b) AS a, greatest(album_a, album_b) AS b, avg(is_similar::INT) > 0.5 AS is_hit
        FROM pair_judgments
        WHERE is_similar IS NOT NULL AND album_a <> album_b AND album_a IN (FROM leaves) AND album_b IN (FROM leaves)
        GROUP BY ALL),
    placed AS (
        SELECT is_hit, least(ab.rank, ba.rank) AS rank FROM verdicts
        LEFT JOIN ranked ab ON ab.src = a AND ab.dst = b LEFT JOIN ranked ba ON ba.src = b AND ba.dst = a)
    SELECT k, count(*) FILTER (rank <= k) AS n_listed, count(*) FILTER (rank <= k AND is_hit) AS n_hits,
           n_hits / nullif(n_listed, 0) AS precision_at_k, n_hits / nullif(count(*) FILTER (is_hit), 0) AS recall_at_k
    FROM (VALUES (1), (5), (10), (50)) sizes(k) LEFT JOIN placed ON true GROUP BY k
"""

NEIGHBOR_EXPOSURE = f"""
    WITH {STORED_FOREST_CTES}, top AS MATERIALIZED (FROM ranked WHERE rank <= 10)
    SELECT l.src AS album,
           (SELECT count(*)::INT FROM top WHERE top.src = l.src) AS n_listed,
           (SELECT count(*) FROM top WHERE top.dst = l.src) AS n_shown,
           (SELECT count(*)::INT FROM top a JOIN top b ON a.dst = b.src AND b.dst = a.src WHERE a.src = l.src)
               AS n_mutual,
           (SELECT min(rank) FROM top WHERE top.dst = l.src) AS best_rank
    FROM leaves l
"""
