-- Sites 1 and 4, June 2024 (UTC-7): reported, removed by month end and views, by content type.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
m AS (SELECT * FROM cur c WHERE c.tenant_id = 1 AND c.classification = 2 AND c.site_id IN (1, 4) AND c.first_notice_at >= TIMESTAMP '2024-06-01 07:00:00' AND c.first_notice_at < TIMESTAMP '2024-07-01 07:00:00')
SELECT site_id, lower(trim(content_type)) AS content_type, count(*) AS reported,
       count(*) FILTER (WHERE removed_at < TIMESTAMP '2024-07-01 07:00:00') AS removed, sum(view_count) AS views
FROM m GROUP BY 1, 2
