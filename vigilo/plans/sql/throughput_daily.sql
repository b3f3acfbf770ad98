-- Per UTC day: matches found per channel, and recognised clip seconds per query for each region.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
x AS (SELECT 1)
SELECT CAST(c.created_at AS DATE) AS day, lower(trim(s.channel)) AS product, CAST(count(*) AS DOUBLE) AS value
FROM cur c JOIN sites s ON s.site_id = c.site_id GROUP BY 1, 2
UNION ALL
SELECT CAST(created_at AS DATE), 'recognition_' || lower(trim(region)),
       CASE WHEN sum(query_count) <> 0 THEN sum(coalesce(clip_seconds, 0)) / sum(query_count) END
FROM tasks GROUP BY 1, 2
