-- Links created 2024-06-24..06-30 (UTC) to infringing p2p matches with no notice, removal or queue entry.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
)
SELECT l.link_id, l.url, ls.name AS site, c.match_id, c.url AS match_url, l.created_at
FROM links l
JOIN cur c ON c.match_id = l.match_id
JOIN sites s ON s.site_id = c.site_id AND lower(trim(s.channel)) = 'p2p'
LEFT JOIN sites ls ON ls.site_id = l.site_id
WHERE l.created_at >= TIMESTAMP '2024-06-24 00:00:00' AND l.created_at < TIMESTAMP '2024-07-01 00:00:00'
  AND l.first_notice_at IS NULL AND l.removed_at IS NULL
  AND c.classification = 2 AND c.notice_count = 0 AND c.removed_at IS NULL AND NOT coalesce(c.queued, false)
