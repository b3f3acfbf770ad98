-- Noticed infringing copies still up at the end of each business day (UTC-8) of 2023 and 2024, by site.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
c AS (
    SELECT site_id, CAST(first_notice_at - INTERVAL 8 HOUR AS DATE) AS noticed, CAST(removed_at - INTERVAL 8 HOUR AS DATE) AS gone
    FROM cur WHERE classification = 2 AND first_notice_at IS NOT NULL
),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
spine AS (SELECT s.site_id, d.day FROM (SELECT DISTINCT site_id FROM c WHERE noticed <= DATE '2024-12-31') s CROSS JOIN days d)
SELECT s.site_id, s.day, count(c.noticed) AS open, avg(s.day - c.noticed) AS mean_age_days
FROM spine s LEFT JOIN c ON c.site_id = s.site_id AND c.noticed <= s.day AND (c.gone IS NULL OR c.gone > s.day)
GROUP BY 1, 2
