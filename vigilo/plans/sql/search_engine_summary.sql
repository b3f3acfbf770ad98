-- Per search engine, June 2024 (UTC-8): noticed hits, removed hits, distinct (URL, title) pairs, scaled removals.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
aliases AS (SELECT lower(trim(raw)) AS k, min(canonical) AS canonical FROM title_aliases GROUP BY 1),
h AS (
    SELECT l.*, c.title_id,
           CASE WHEN l.parent_link_id IS NOT NULL THEN (SELECT p.url FROM links p WHERE p.link_id = l.parent_link_id)
                WHEN l.item_id IS NOT NULL THEN (SELECT min(i.url) FROM file_items i WHERE i.item_id = l.item_id)
                ELSE c.url END AS hit_url
    FROM links l JOIN sites s ON s.site_id = l.site_id AND lower(trim(s.channel)) = 'search'
    JOIN cur c ON c.match_id = l.match_id
    WHERE l.first_notice_at >= TIMESTAMP '2024-06-01 08:00:00' AND l.first_notice_at < TIMESTAMP '2024-07-01 08:00:00'
),
a AS (
    SELECT site_id, count(*) AS rows, count(*) FILTER (WHERE removed_at IS NOT NULL) AS removed_rows,
           count(DISTINCT (hit_url, title_id)) AS distinct_pairs
    FROM h WHERE hit_url IS NOT NULL GROUP BY 1
)
SELECT site_id, rows, removed_rows, distinct_pairs AS "distinct",
       (2 * removed_rows * distinct_pairs + rows) // (2 * rows) AS removals
FROM a
