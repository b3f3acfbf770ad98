-- Daily (UTC-8) infringing-match counts by clip length bucket and matched length bucket.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1 AND classification = 2
),
v AS (
    SELECT CAST(created_at - INTERVAL 8 HOUR AS DATE) AS day, 'clip' AS measure, clip_seconds AS s FROM cur
    UNION ALL
    SELECT CAST(created_at - INTERVAL 8 HOUR AS DATE), 'matched', greatest(video_seconds, audio_seconds) FROM cur
)
SELECT day, measure,
       CASE WHEN s < 30 THEN 'under_30' WHEN s < 60 THEN 'to_1m' WHEN s < 120 THEN 'to_2m' WHEN s < 180 THEN 'to_3m'
            WHEN s < 240 THEN 'to_4m' WHEN s < 300 THEN 'to_5m' ELSE 'over_5m' END AS bucket,
       count(*) AS matches
FROM v WHERE s IS NOT NULL GROUP BY 1, 2, 3
