-- Daily rank per site for June 2024; days without a usable snapshot take the site's newest usable one.
WITH usable AS (
    SELECT site_id, day, min(rank) AS rank FROM site_ranks WHERE rank IS NOT NULL AND rank <> 0 GROUP BY 1, 2
),
newest AS (SELECT site_id, arg_max(rank, day) AS rank FROM usable GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT s.site_id, d.day, coalesce(u.rank, n.rank) AS rank, u.rank IS NULL AND n.rank IS NOT NULL AS filled
FROM sites s CROSS JOIN days d
LEFT JOIN usable u ON u.site_id = s.site_id AND u.day = d.day
LEFT JOIN newest n ON n.site_id = s.site_id
