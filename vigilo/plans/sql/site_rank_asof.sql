-- Each site and calendar month of 2023-2024 with the rank on the month's latest global snapshot day.
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
snaps AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, max(day) AS snapshot_day FROM site_ranks GROUP BY 1)
SELECT s.site_id, mo.month, sn.snapshot_day,
       (SELECT min(CASE WHEN r.rank <> 0 THEN r.rank END) FROM site_ranks r WHERE r.site_id = s.site_id AND r.day = sn.snapshot_day) AS rank,
       (SELECT min(CASE WHEN r.top_country <> 'unknown' THEN r.top_country END) FROM site_ranks r
         WHERE r.site_id = s.site_id AND r.day = sn.snapshot_day) AS top_country
FROM sites s CROSS JOIN months mo LEFT JOIN snaps sn ON sn.month = mo.month
