-- Sites that removed 80% or less of what they were noticed about from 2024-06-23 to 2024-06-29 (UTC).
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
s AS (
    SELECT site_id, count(removed_at) / count(*) AS rate FROM cur
    WHERE classification = 2 AND notice_count > 0
      AND first_notice_at >= TIMESTAMP '2024-06-23 00:00:00' AND first_notice_at < TIMESTAMP '2024-06-30 00:00:00'
    GROUP BY 1
)
SELECT count(*) AS sites, count(*) FILTER (WHERE rate <= 0.8) AS low_sites,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE rate <= 0.8) / count(*) END AS low_share
FROM s
