-- The replica: each match's newest version, every column but loaded_at, file_id 0 as NULL.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
)
SELECT match_id, tenant_id, title_id, site_id, CASE WHEN file_id = 0 THEN NULL ELSE file_id END AS file_id, content_key, classification, notice_count, view_count, created_at, updated_at, posted_at, first_notice_at, last_notice_at, removed_at, clip_seconds, video_seconds, audio_seconds, clip_bytes, queued, rule_applied, poster_whitelisted, url, clip_title, poster, title, content_type FROM cur
