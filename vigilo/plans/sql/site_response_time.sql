-- Per site, June 2024 (UTC-8): noticed, removed and mean whole hours from notice to removal over removed clips.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
m AS (
    SELECT * FROM cur WHERE classification = 2
      AND first_notice_at >= TIMESTAMP '2024-06-01 08:00:00' AND first_notice_at < TIMESTAMP '2024-07-01 08:00:00'
)
SELECT site_id, count(*) AS noticed, count(removed_at) AS removed,
       avg(trunc((epoch_us(removed_at) - epoch_us(first_notice_at)) / 3600000000.0)) FILTER (WHERE removed_at IS NOT NULL) AS mean_hours
FROM m GROUP BY 1
