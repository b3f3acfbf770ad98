-- Per tenant, business day (UTC-8) and channel: matched, noticed and removed on their own clocks; P2P hashes.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
m AS (SELECT c.*, lower(trim(s.channel)) AS channel FROM cur c JOIN sites s ON s.site_id = c.site_id
      WHERE lower(trim(s.channel)) IN ('ugc', 'cyberlocker', 'hybrid', 'p2p')),
l AS (
    SELECT l.*, c.tenant_id, lower(trim(s.channel)) AS channel FROM links l
    JOIN sites s ON s.site_id = l.site_id AND lower(trim(s.channel)) IN ('linking', 'search')
    JOIN cur c ON c.match_id = l.match_id
),
e AS (
    SELECT tenant_id, CAST(created_at - INTERVAL 8 HOUR AS DATE) AS day, channel, 'matched' AS kind, content_key FROM m
    UNION ALL SELECT tenant_id, CAST(first_notice_at - INTERVAL 8 HOUR AS DATE), channel, 'noticed', NULL FROM m WHERE first_notice_at IS NOT NULL
    UNION ALL SELECT tenant_id, CAST(removed_at - INTERVAL 8 HOUR AS DATE), channel, 'removed', NULL FROM m WHERE removed_at IS NOT NULL
    UNION ALL SELECT tenant_id, CAST(created_at - INTERVAL 8 HOUR AS DATE), channel, 'matched', NULL FROM l
    UNION ALL SELECT tenant_id, CAST(first_notice_at - INTERVAL 8 HOUR AS DATE), channel, 'noticed', NULL FROM l WHERE first_notice_at IS NOT NULL
    UNION ALL SELECT tenant_id, CAST(removed_at - INTERVAL 8 HOUR AS DATE), channel, 'removed', NULL FROM l WHERE removed_at IS NOT NULL
)
SELECT tenant_id, day, channel, count(*) FILTER (WHERE kind = 'matched') AS matched,
       count(*) FILTER (WHERE kind = 'noticed') AS noticed, count(*) FILTER (WHERE kind = 'removed') AS removed,
       count(DISTINCT content_key) FILTER (WHERE kind = 'matched' AND channel = 'p2p') AS hashes
FROM e GROUP BY 1, 2, 3
