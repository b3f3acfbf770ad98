-- Catalogue status as of 2024-07-01: titles and days tracked by content type, title, tier, status, release date.
WITH t AS (
    SELECT *,
           CASE WHEN deleted THEN 'deleted'
                WHEN setting_id IS NULL OR stop_at + INTERVAL 1 DAY <= TIMESTAMP '2024-07-01 00:00:00' THEN 'inactive'
                WHEN start_at > TIMESTAMP '2024-07-01 00:00:00' THEN 'requested'
                ELSE 'active' END AS status
    FROM titles
)
SELECT lower(trim(content_type)) AS content_type, title, tier, status, release_date, count(*) AS titles,
       CAST(date_diff('day', CAST(min(start_at) AS DATE),
                      CAST(max(coalesce(stop_at, TIMESTAMP '2024-07-01 00:00:00')) AS DATE)) AS INTEGER) AS days_tracked
FROM t GROUP BY 1, 2, 3, 4, 5
