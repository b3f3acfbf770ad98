-- Seven-day windows ending each day of June 2024 (UTC) per hosting channel: noticed infringing matches,
-- removed before the window end, and the rate.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
m AS (
    SELECT c.*, lower(trim(s.channel)) AS channel FROM cur c JOIN sites s ON s.site_id = c.site_id
    WHERE c.classification = 2 AND lower(trim(s.channel)) IN ('ugc', 'cyberlocker', 'hybrid')
),
grid AS (
    SELECT ch.channel, CAST(d.day AS DATE) AS day
    FROM (SELECT unnest(['ugc', 'cyberlocker', 'hybrid']) AS channel) ch
    CROSS JOIN (SELECT unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS day) d
),
a AS (
    SELECT g.day, g.channel,
           (SELECT count(*) FROM m WHERE m.channel = g.channel AND m.first_notice_at >= g.day - INTERVAL 6 DAY
              AND m.first_notice_at < g.day + INTERVAL 1 DAY) AS noticed,
           (SELECT count(*) FROM m WHERE m.channel = g.channel AND m.first_notice_at >= g.day - INTERVAL 6 DAY
              AND m.first_notice_at < g.day + INTERVAL 1 DAY AND m.removed_at < g.day + INTERVAL 1 DAY) AS removed
    FROM grid g
)
SELECT day, channel, noticed, removed, CASE WHEN noticed > 0 THEN removed / noticed END AS rate FROM a
