-- Each current match with its enforcement status, match type and matched percents of clip length.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
x AS (SELECT 1)
SELECT match_id,
       CASE WHEN removed_at IS NOT NULL THEN 'removed'
            WHEN notice_count = 0 AND NOT coalesce(queued, false) THEN 'active'
            WHEN notice_count > 0 THEN 'sent'
            WHEN coalesce(queued, false) THEN 'queued'
            WHEN coalesce(rule_applied, false) THEN 'filtered' ELSE '' END AS status,
       CASE WHEN video_seconds > 0 AND audio_seconds > 0 THEN 'both' WHEN video_seconds > 0 THEN 'video'
            WHEN audio_seconds > 0 THEN 'audio' ELSE 'unverified' END AS match_type,
       CASE WHEN clip_seconds <> 0 THEN 100.0 * video_seconds / clip_seconds END AS video_pct,
       CASE WHEN clip_seconds <> 0 THEN 100.0 * audio_seconds / clip_seconds END AS audio_pct
FROM cur
