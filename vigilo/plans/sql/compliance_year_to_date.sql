-- Year to date (UTC-7) per channel and active title: reported, removed before 2024-07-01 07:00, removed share.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
m AS (
    SELECT c.*, lower(trim(s.channel)) AS channel, s.country_code AS site_country
    FROM cur c JOIN sites s ON s.site_id = c.site_id
    WHERE c.tenant_id = 1 AND c.classification = 2 AND lower(trim(s.channel)) IN ('ugc', 'hybrid') AND c.first_notice_at >= TIMESTAMP '2024-01-01 07:00:00' AND c.first_notice_at < TIMESTAMP '2024-07-01 07:00:00' AND c.title_id IN (SELECT title_id FROM titles WHERE NOT deleted AND setting_id IS NOT NULL
                       AND (stop_at IS NULL OR stop_at + INTERVAL 1 DAY > TIMESTAMP '2024-07-01 07:00:00') AND start_at <= TIMESTAMP '2024-07-01 07:00:00')
),
a AS (
    SELECT channel, lower(trim(title)) AS title, count(*) AS reported, count(*) FILTER (WHERE removed_at < TIMESTAMP '2024-07-01 07:00:00') AS removed
    FROM m GROUP BY 1, 2
)
SELECT channel, title, reported, removed, removed / reported AS compliant FROM a
