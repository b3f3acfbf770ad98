-- Tenant 1's watch list of June 2024 (UTC) on hosting channels, every value as the client's files show it.
WITH listing AS (
    WITH cur AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
        ) WHERE rn = 1
    ),
    m AS (
        SELECT c.*, lower(trim(s.channel)) AS channel, s.name AS site, s.country_code AS site_country, t.title AS ttitle
        FROM cur c JOIN sites s ON s.site_id = c.site_id JOIN titles t ON t.title_id = c.title_id AND t.tier = 1
        WHERE c.tenant_id = 1 AND c.classification = 2
          AND c.created_at >= TIMESTAMP '2024-06-01 00:00:00' AND c.created_at < TIMESTAMP '2024-07-01 00:00:00'
    ),
    pc AS (
        SELECT p.title_id, p.content_key,
               array_to_string(list_sort(list_distinct(list(upper(trim(p.country_code))))), ',') AS countries
        FROM peer_sightings p GROUP BY 1, 2
    )
    SELECT m.match_id, m.channel, m.url,
           CASE WHEN m.removed_at IS NOT NULL THEN 'removed'
                WHEN m.notice_count = 0 AND NOT coalesce(m.queued, false) THEN 'active'
                WHEN m.notice_count > 0 THEN 'sent'
                WHEN coalesce(m.queued, false) THEN 'queued'
                WHEN coalesce(m.rule_applied, false) THEN 'filtered' ELSE '' END AS status,
           CASE WHEN m.video_seconds > 0 AND m.audio_seconds > 0 THEN 'both' WHEN m.video_seconds > 0 THEN 'video'
                WHEN m.audio_seconds > 0 THEN 'audio' ELSE 'unverified' END AS match_type,
           CASE WHEN m.clip_seconds <> 0 THEN 100.0 * m.video_seconds / m.clip_seconds END AS video_pct,
           CASE WHEN m.clip_seconds <> 0 THEN 100.0 * m.audio_seconds / m.clip_seconds END AS audio_pct,
           m.site, m.site_country AS country_code, m.ttitle AS title,
           CASE WHEN m.channel = 'p2p' AND pc.countries <> '' THEN pc.countries END AS peer_countries
    FROM m LEFT JOIN pc ON pc.title_id = m.title_id AND pc.content_key = m.content_key
),
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
)
SELECT CAST(l.match_id AS VARCHAR) AS match_id, l.channel, coalesce(l.title, '') AS title, coalesce(regexp_replace(c.url, '[\r\n\t]', ' ', 'g'), '') AS url,
       coalesce(regexp_replace(c.clip_title, '[\r\n\t]', ' ', 'g'), '') AS clip_title, coalesce(l.site, '') AS site, l.status, l.match_type,
       CASE WHEN c.view_count <> 0 THEN CAST(c.view_count AS VARCHAR) ELSE '-' END AS views,
       printf('%02d:%02d:%02d', c.clip_seconds // 3600, c.clip_seconds // 60 % 60, c.clip_seconds % 60) AS clip_duration,
       coalesce(strftime(c.posted_at, '%m/%d/%Y'), '') AS posted_on, coalesce(strftime(c.last_notice_at, '%Y-%m-%d %H:%M:%S'), '') AS last_notice_at,
       coalesce(strftime(c.removed_at, '%Y-%m-%d %H:%M:%S'), '') AS removed_at
FROM listing l JOIN cur c ON c.match_id = l.match_id
WHERE l.channel IN ('ugc', 'cyberlocker', 'hybrid')
