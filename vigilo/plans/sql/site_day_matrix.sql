-- Site-by-day matrix (sites 1-12, June 2024, UTC-8) of infringements found, '/' before coverage, with a Total row.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
c AS (SELECT * FROM cur WHERE site_id BETWEEN 1 AND 12),
cov AS (SELECT site_id, min(CAST(created_at - INTERVAL 8 HOUR AS DATE)) AS start FROM c GROUP BY 1),
cnt AS (
    SELECT site_id, CAST(created_at - INTERVAL 8 HOUR AS DATE) AS day, count(*) AS n FROM c WHERE classification = 2 GROUP BY 1, 2
),
grid AS (
    SELECT s.site_id, CAST(d.day AS DATE) AS day, day(CAST(d.day AS DATE)) AS dom, cov.start,
           coalesce(cnt.n, 0) AS n0
    FROM (SELECT range AS site_id FROM range(1, 13)) s
    CROSS JOIN (SELECT unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS day) d
    LEFT JOIN cov ON cov.site_id = s.site_id
    LEFT JOIN cnt ON cnt.site_id = s.site_id AND cnt.day = CAST(d.day AS DATE)
),
cells AS (
    SELECT site_id, dom, CASE WHEN start IS NOT NULL AND day >= start THEN CAST(n0 AS VARCHAR) ELSE '/' END AS cell,
           CASE WHEN start IS NOT NULL AND day >= start THEN n0 ELSE 0 END AS n
    FROM grid
)
SELECT CAST(site_id AS VARCHAR) AS label, coalesce(max(cell) FILTER (WHERE dom = 1), '/') AS d01, coalesce(max(cell) FILTER (WHERE dom = 2), '/') AS d02, coalesce(max(cell) FILTER (WHERE dom = 3), '/') AS d03, coalesce(max(cell) FILTER (WHERE dom = 4), '/') AS d04, coalesce(max(cell) FILTER (WHERE dom = 5), '/') AS d05, coalesce(max(cell) FILTER (WHERE dom = 6), '/') AS d06, coalesce(max(cell) FILTER (WHERE dom = 7), '/') AS d07, coalesce(max(cell) FILTER (WHERE dom = 8), '/') AS d08, coalesce(max(cell) FILTER (WHERE dom = 9), '/') AS d09, coalesce(max(cell) FILTER (WHERE dom = 10), '/') AS d10, coalesce(max(cell) FILTER (WHERE dom = 11), '/') AS d11, coalesce(max(cell) FILTER (WHERE dom = 12), '/') AS d12, coalesce(max(cell) FILTER (WHERE dom = 13), '/') AS d13, coalesce(max(cell) FILTER (WHERE dom = 14), '/') AS d14, coalesce(max(cell) FILTER (WHERE dom = 15), '/') AS d15, coalesce(max(cell) FILTER (WHERE dom = 16), '/') AS d16, coalesce(max(cell) FILTER (WHERE dom = 17), '/') AS d17, coalesce(max(cell) FILTER (WHERE dom = 18), '/') AS d18, coalesce(max(cell) FILTER (WHERE dom = 19), '/') AS d19, coalesce(max(cell) FILTER (WHERE dom = 20), '/') AS d20, coalesce(max(cell) FILTER (WHERE dom = 21), '/') AS d21, coalesce(max(cell) FILTER (WHERE dom = 22), '/') AS d22, coalesce(max(cell) FILTER (WHERE dom = 23), '/') AS d23, coalesce(max(cell) FILTER (WHERE dom = 24), '/') AS d24, coalesce(max(cell) FILTER (WHERE dom = 25), '/') AS d25, coalesce(max(cell) FILTER (WHERE dom = 26), '/') AS d26, coalesce(max(cell) FILTER (WHERE dom = 27), '/') AS d27, coalesce(max(cell) FILTER (WHERE dom = 28), '/') AS d28, coalesce(max(cell) FILTER (WHERE dom = 29), '/') AS d29, coalesce(max(cell) FILTER (WHERE dom = 30), '/') AS d30 FROM cells GROUP BY site_id
UNION ALL
SELECT 'Total', CAST(coalesce(sum(n) FILTER (WHERE dom = 1), 0) AS VARCHAR) AS d01, CAST(coalesce(sum(n) FILTER (WHERE dom = 2), 0) AS VARCHAR) AS d02, CAST(coalesce(sum(n) FILTER (WHERE dom = 3), 0) AS VARCHAR) AS d03, CAST(coalesce(sum(n) FILTER (WHERE dom = 4), 0) AS VARCHAR) AS d04, CAST(coalesce(sum(n) FILTER (WHERE dom = 5), 0) AS VARCHAR) AS d05, CAST(coalesce(sum(n) FILTER (WHERE dom = 6), 0) AS VARCHAR) AS d06, CAST(coalesce(sum(n) FILTER (WHERE dom = 7), 0) AS VARCHAR) AS d07, CAST(coalesce(sum(n) FILTER (WHERE dom = 8), 0) AS VARCHAR) AS d08, CAST(coalesce(sum(n) FILTER (WHERE dom = 9), 0) AS VARCHAR) AS d09, CAST(coalesce(sum(n) FILTER (WHERE dom = 10), 0) AS VARCHAR) AS d10, CAST(coalesce(sum(n) FILTER (WHERE dom = 11), 0) AS VARCHAR) AS d11, CAST(coalesce(sum(n) FILTER (WHERE dom = 12), 0) AS VARCHAR) AS d12, CAST(coalesce(sum(n) FILTER (WHERE dom = 13), 0) AS VARCHAR) AS d13, CAST(coalesce(sum(n) FILTER (WHERE dom = 14), 0) AS VARCHAR) AS d14, CAST(coalesce(sum(n) FILTER (WHERE dom = 15), 0) AS VARCHAR) AS d15, CAST(coalesce(sum(n) FILTER (WHERE dom = 16), 0) AS VARCHAR) AS d16, CAST(coalesce(sum(n) FILTER (WHERE dom = 17), 0) AS VARCHAR) AS d17, CAST(coalesce(sum(n) FILTER (WHERE dom = 18), 0) AS VARCHAR) AS d18, CAST(coalesce(sum(n) FILTER (WHERE dom = 19), 0) AS VARCHAR) AS d19, CAST(coalesce(sum(n) FILTER (WHERE dom = 20), 0) AS VARCHAR) AS d20, CAST(coalesce(sum(n) FILTER (WHERE dom = 21), 0) AS VARCHAR) AS d21, CAST(coalesce(sum(n) FILTER (WHERE dom = 22), 0) AS VARCHAR) AS d22, CAST(coalesce(sum(n) FILTER (WHERE dom = 23), 0) AS VARCHAR) AS d23, CAST(coalesce(sum(n) FILTER (WHERE dom = 24), 0) AS VARCHAR) AS d24, CAST(coalesce(sum(n) FILTER (WHERE dom = 25), 0) AS VARCHAR) AS d25, CAST(coalesce(sum(n) FILTER (WHERE dom = 26), 0) AS VARCHAR) AS d26, CAST(coalesce(sum(n) FILTER (WHERE dom = 27), 0) AS VARCHAR) AS d27, CAST(coalesce(sum(n) FILTER (WHERE dom = 28), 0) AS VARCHAR) AS d28, CAST(coalesce(sum(n) FILTER (WHERE dom = 29), 0) AS VARCHAR) AS d29, CAST(coalesce(sum(n) FILTER (WHERE dom = 30), 0) AS VARCHAR) AS d30 FROM cells
