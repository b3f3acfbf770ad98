-- Current matches with their business day (UTC-8) of creation; line breaks in text become spaces.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
)
SELECT CAST(created_at - INTERVAL 8 HOUR AS DATE) AS day, match_id, tenant_id, title_id, site_id, classification,
       notice_count, view_count, created_at, first_notice_at, removed_at,
       regexp_replace(url, '[\r\n]', ' ', 'g') AS url, regexp_replace(clip_title, '[\r\n]', ' ', 'g') AS clip_title
FROM cur
