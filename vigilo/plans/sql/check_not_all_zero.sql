-- Per business day (UTC-8) of June 2024 and channel: the rounded sum of views of matches created that day.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
v AS (
    SELECT CAST(c.created_at - INTERVAL 8 HOUR AS DATE) AS day, lower(trim(s.channel)) AS channel, round(sum(c.view_count)) AS v
    FROM cur c JOIN sites s ON s.site_id = c.site_id GROUP BY 1, 2
),
grid AS (
    SELECT ch.channel, CAST(d.day AS DATE) AS day
    FROM (SELECT unnest(['ugc', 'cyberlocker', 'hybrid', 'p2p']) AS channel) ch
    CROSS JOIN (SELECT unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS day) d
)
SELECT 'not_all_zero' AS "check", g.channel AS subject, g.day AS period, CAST(v.v AS DOUBLE) AS value,
       coalesce(v.v IS NOT NULL AND v.v <> 0, false) AS passed
FROM grid g LEFT JOIN v ON v.channel = g.channel AND v.day = g.day
