-- Tier 1 and 2 films and series with status as of 2024-07-01 and noticed and removed infringements.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
a AS (
    SELECT title_id, count(*) AS noticed, count(removed_at) AS removed FROM cur
    WHERE classification = 2 AND notice_count > 0 GROUP BY 1
)
SELECT t.title_id, t.title, lower(trim(t.content_type)) AS content_type, t.tier,
       CASE WHEN t.deleted THEN 'deleted'
            WHEN t.setting_id IS NULL OR t.stop_at + INTERVAL 1 DAY <= TIMESTAMP '2024-07-01 00:00:00' THEN 'inactive'
            WHEN t.start_at > TIMESTAMP '2024-07-01 00:00:00' THEN 'requested' ELSE 'active' END AS status,
       coalesce(a.noticed, 0) AS noticed, coalesce(a.removed, 0) AS removed
FROM titles t LEFT JOIN a ON a.title_id = t.title_id
WHERE t.tier IN (1, 2) AND lower(trim(t.content_type)) IN ('movie', 'tv')
