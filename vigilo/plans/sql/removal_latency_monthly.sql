-- Removals before month end by time from first notice, June 2024 (UTC-7), per channel and site.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
m AS (
    SELECT c.*, lower(trim(s.channel)) AS channel, s.country_code AS site_country
    FROM cur c JOIN sites s ON s.site_id = c.site_id
    WHERE c.tenant_id = 1 AND c.classification = 2 AND lower(trim(s.channel)) IN ('ugc', 'hybrid') AND c.first_notice_at >= TIMESTAMP '2024-06-01 07:00:00' AND c.first_notice_at < TIMESTAMP '2024-07-01 07:00:00' AND c.notice_count > 0 AND c.title_id IN (SELECT title_id FROM titles WHERE setting_id IS NOT NULL OR stop_at >= TIMESTAMP '2024-01-01 07:00:00')
),
r AS (SELECT *, removed_at < TIMESTAMP '2024-07-01 07:00:00' AS gone FROM m)
SELECT channel, site_id,
       count(*) FILTER (WHERE gone AND removed_at < first_notice_at + INTERVAL 1 DAY) AS under_1d,
       count(*) FILTER (WHERE gone AND removed_at >= first_notice_at + INTERVAL 1 DAY AND removed_at < first_notice_at + INTERVAL 3 DAY) AS d1_3,
       count(*) FILTER (WHERE gone AND removed_at >= first_notice_at + INTERVAL 3 DAY AND removed_at < first_notice_at + INTERVAL 5 DAY) AS d3_5,
       count(*) FILTER (WHERE gone AND removed_at >= first_notice_at + INTERVAL 5 DAY AND removed_at < first_notice_at + INTERVAL 7 DAY) AS d5_7,
       count(*) FILTER (WHERE gone AND removed_at >= first_notice_at + INTERVAL 7 DAY) AS d7_plus,
       count(*) FILTER (WHERE gone) AS removed
FROM r GROUP BY 1, 2
