-- Drops of infringing matches found (business days, UTC-8) against the previous n periods: daily, weekly, monthly.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
found AS (
    SELECT lower(trim(s.channel)) AS channel, CAST(c.created_at - INTERVAL 8 HOUR AS DATE) AS day
    FROM cur c JOIN sites s ON s.site_id = c.site_id WHERE c.classification = 2
),
scored_d AS (
    SELECT ch.channel, CAST(p.period AS DATE) AS period,
           (SELECT count(*) FROM found f WHERE f.channel = ch.channel AND f.day = CAST(p.period AS DATE)) AS cur_n,
           (SELECT count(*) FROM found f WHERE f.channel = ch.channel AND f.day >= CAST(p.period AS DATE) - INTERVAL 20 DAY
                                          AND f.day < CAST(p.period AS DATE)) AS base
    FROM (SELECT unnest(['ugc', 'cyberlocker', 'hybrid', 'p2p']) AS channel) ch
    CROSS JOIN (SELECT unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS period) p
),
scored_w AS (
    SELECT ch.channel, CAST(p.period AS DATE) AS period,
           (SELECT count(*) FROM found f WHERE f.channel = ch.channel AND CAST(date_trunc('week', f.day) AS DATE) = CAST(p.period AS DATE)) AS cur_n,
           (SELECT count(*) FROM found f WHERE f.channel = ch.channel AND CAST(date_trunc('week', f.day) AS DATE) >= CAST(p.period AS DATE) - INTERVAL 14 DAY
                                          AND CAST(date_trunc('week', f.day) AS DATE) < CAST(p.period AS DATE)) AS base
    FROM (SELECT unnest(['ugc', 'cyberlocker', 'hybrid', 'p2p']) AS channel) ch
    CROSS JOIN (SELECT unnest(generate_series(DATE '2024-06-03', DATE '2024-06-24', INTERVAL 1 WEEK)) AS period) p
),
scored_m AS (
    SELECT ch.channel, CAST(p.period AS DATE) AS period,
           (SELECT count(*) FROM found f WHERE f.channel = ch.channel AND CAST(date_trunc('month', f.day) AS DATE) = CAST(p.period AS DATE)) AS cur_n,
           (SELECT count(*) FROM found f WHERE f.channel = ch.channel AND CAST(date_trunc('month', f.day) AS DATE) >= CAST(p.period AS DATE) - INTERVAL 3 MONTH
                                          AND CAST(date_trunc('month', f.day) AS DATE) < CAST(p.period AS DATE)) AS base
    FROM (SELECT unnest(['ugc', 'cyberlocker', 'hybrid', 'p2p']) AS channel) ch
    CROSS JOIN (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-06-01', INTERVAL 1 MONTH)) AS period) p
)
SELECT 'drop_daily' AS "check", channel AS subject, period, CASE WHEN base <> 0 THEN round(100.0 * 20 * cur_n / base) END AS value,
       coalesce(base <> 0 AND round(100.0 * 20 * cur_n / base) >= 15, false) AS passed FROM scored_d
UNION ALL
SELECT 'drop_weekly', channel, period, CASE WHEN base <> 0 THEN round(100.0 * 2 * cur_n / base) END,
       coalesce(base <> 0 AND round(100.0 * 2 * cur_n / base) >= 5, false) FROM scored_w
UNION ALL
SELECT 'drop_monthly', channel, period, CASE WHEN base <> 0 THEN round(100.0 * 3 * cur_n / base) END,
       coalesce(base <> 0 AND round(100.0 * 3 * cur_n / base) >= 40, false) FROM scored_m
