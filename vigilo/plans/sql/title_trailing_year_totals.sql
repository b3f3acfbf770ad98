-- Trailing 12-month noticed infringements per title for each month of 2024 (business months, UTC-8).
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
mc AS (
    SELECT title_id, CAST(date_trunc('month', CAST(first_notice_at - INTERVAL 8 HOUR AS DATE)) AS DATE) AS month, count(*) AS n
    FROM cur WHERE classification = 2 GROUP BY 1, 2
),
mc2 AS (SELECT * FROM mc WHERE month >= DATE '2023-01-01' AND month < DATE '2025-01-01'),
months AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
grid AS (SELECT t.title_id, m.month FROM (SELECT DISTINCT title_id FROM mc2) t CROSS JOIN months m),
out AS (
    SELECT g.title_id, g.month,
           coalesce((SELECT n FROM mc2 WHERE mc2.title_id = g.title_id AND mc2.month = g.month), 0) AS month_count,
           coalesce((SELECT sum(n) FROM mc2 WHERE mc2.title_id = g.title_id AND mc2.month > g.month - INTERVAL 12 MONTH
                     AND mc2.month <= g.month), 0) AS "trailing"
    FROM grid g
)
SELECT * FROM out WHERE "trailing" <> 0
