-- Monthly (UTC) ugc enforcement summary of tenant 1 for 2023-2024, with running all-time views.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
m AS (
    SELECT c.* FROM cur c JOIN sites s ON s.site_id = c.site_id
    WHERE c.tenant_id = 1 AND c.notice_count > 0 AND lower(trim(s.channel)) = 'ugc'
      AND c.first_notice_at >= TIMESTAMP '2023-01-01 00:00:00' AND c.first_notice_at < TIMESTAMP '2025-01-01 00:00:00'
),
a AS (
    SELECT CAST(date_trunc('month', first_notice_at) AS DATE) AS month, count(*) AS noticed,
           count(*) FILTER (WHERE removed_at IS NOT NULL AND coalesce(file_id, 0) = 0) AS removed,
           sum(coalesce(view_count, 0)) AS views
    FROM m GROUP BY 1
),
months AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT mo.month, coalesce(a.noticed, 0) AS noticed, coalesce(a.removed, 0) AS removed, coalesce(a.views, 0) AS views,
       sum(coalesce(a.views, 0)) OVER (ORDER BY mo.month) AS all_time_views
FROM months mo LEFT JOIN a ON a.month = mo.month
