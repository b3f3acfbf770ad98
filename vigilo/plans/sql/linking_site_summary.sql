-- Per linking site, June 2024 (UTC-8): link-by-item rows of noticed infringing matches and removed ones.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
aliases AS (SELECT lower(trim(raw)) AS k, min(canonical) AS canonical FROM title_aliases GROUP BY 1),
m AS (
    SELECT c.* FROM cur c JOIN sites s ON s.site_id = c.site_id
    WHERE c.classification = 2
      AND c.first_notice_at >= TIMESTAMP '2024-06-01 08:00:00' AND c.first_notice_at < TIMESTAMP '2024-07-01 08:00:00'
),
l AS (
    SELECT l.site_id, s.name AS site, m.removed_at,
           greatest(coalesce(len(list_distinct(l.item_ids)), 0), 1) AS n
    FROM links l JOIN sites s ON s.site_id = l.site_id AND lower(trim(s.channel)) = 'linking'
    JOIN m ON m.match_id = l.match_id
)
SELECT site_id, site, sum(n) AS links, coalesce(sum(n) FILTER (WHERE removed_at IS NOT NULL), 0) AS removed
FROM l GROUP BY 1, 2
