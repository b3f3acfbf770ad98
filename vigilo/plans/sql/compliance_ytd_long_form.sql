-- Year to date per month (UTC-7), channel, site and title: clips over 600 s reported and removed by period end.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
m AS (
    SELECT c.*, lower(trim(s.channel)) AS channel, s.country_code AS site_country
    FROM cur c JOIN sites s ON s.site_id = c.site_id
    WHERE c.tenant_id = 1 AND c.classification = 2 AND lower(trim(s.channel)) IN ('ugc', 'hybrid') AND c.first_notice_at >= TIMESTAMP '2024-01-01 07:00:00' AND c.first_notice_at < TIMESTAMP '2024-07-01 07:00:00' AND c.clip_seconds > 600
),
x AS (SELECT 1)
SELECT CAST(date_trunc('month', CAST(first_notice_at - INTERVAL 7 HOUR AS DATE)) AS DATE) AS month, channel, site_id,
       lower(trim(title)) AS title, count(*) AS reported, count(*) FILTER (WHERE removed_at < TIMESTAMP '2024-07-01 07:00:00') AS removed
FROM m GROUP BY 1, 2, 3, 4
