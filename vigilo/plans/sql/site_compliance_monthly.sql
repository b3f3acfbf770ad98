-- By channel, site, long-form flag and host country for June 2024 (UTC-7): reported, removed by month end,
-- removed after one or several notices, views gained in the calendar month.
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
g AS (
    SELECT match_id,
           greatest(coalesce(max(view_count) FILTER (WHERE observed_at >= TIMESTAMP '2024-06-01 00:00:00'
                                                   AND observed_at < TIMESTAMP '2024-07-01 00:00:00'), 0)
                    - coalesce(max(view_count) FILTER (WHERE observed_at < TIMESTAMP '2024-06-01 00:00:00'), 0), 0) AS gained
    FROM view_history WHERE view_count IS NOT NULL GROUP BY 1
)
SELECT m.channel, m.site_id, m.clip_seconds >= 600 AS long_form, m.site_country AS country_code, count(*) AS reported,
       count(*) FILTER (WHERE m.removed_at < TIMESTAMP '2024-07-01 07:00:00') AS removed,
       count(*) FILTER (WHERE m.removed_at < TIMESTAMP '2024-07-01 07:00:00' AND m.notice_count = 1) AS removed_one,
       count(*) FILTER (WHERE m.removed_at < TIMESTAMP '2024-07-01 07:00:00' AND m.notice_count > 1) AS removed_several,
       coalesce(sum(g.gained), 0) AS views_gained
FROM m LEFT JOIN g ON g.match_id = m.match_id
GROUP BY 1, 2, 3, 4
