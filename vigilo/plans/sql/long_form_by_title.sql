-- Infringing clips over 600 s noticed in June 2024 (UTC-7) by content type, tier and title, active titles only.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
m AS (
    SELECT c.*, lower(trim(s.channel)) AS channel, s.country_code AS site_country
    FROM cur c JOIN sites s ON s.site_id = c.site_id
    WHERE c.tenant_id = 1 AND c.classification = 2 AND lower(trim(s.channel)) IN ('ugc', 'hybrid') AND c.first_notice_at >= TIMESTAMP '2024-06-01 07:00:00' AND c.first_notice_at < TIMESTAMP '2024-07-01 07:00:00' AND c.clip_seconds > 600 AND c.title_id IN (SELECT title_id FROM titles WHERE NOT deleted AND setting_id IS NOT NULL
                       AND (stop_at IS NULL OR stop_at + INTERVAL 1 DAY > TIMESTAMP '2024-07-01 07:00:00') AND start_at <= TIMESTAMP '2024-07-01 07:00:00')
),
x AS (SELECT 1)
SELECT lower(trim(m.content_type)) AS content_type, t.tier, lower(trim(m.title)) AS title, count(*) AS reported
FROM m JOIN titles t ON t.title_id = m.title_id GROUP BY 1, 2, 3
