-- Per channel over 2024-06-24..06-30 (UTC): rows, removed in the window, removed share, mean seconds to removal.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
m AS (SELECT c.*, lower(trim(s.channel)) AS channel FROM cur c JOIN sites s ON s.site_id = c.site_id),
h AS (
    SELECT channel, count(*) AS total,
           count(*) FILTER (WHERE removed_at >= TIMESTAMP '2024-06-24' AND removed_at < TIMESTAMP '2024-07-01') AS removed,
           avg(CASE WHEN removed_at >= TIMESTAMP '2024-06-24' AND removed_at < TIMESTAMP '2024-07-01'
                    THEN (epoch_us(removed_at) - epoch_us(first_notice_at)) / 1000000.0 ELSE 0 END) AS mean_seconds
    FROM m WHERE channel IN ('ugc', 'hybrid')
      AND first_notice_at >= TIMESTAMP '2024-06-24' AND first_notice_at < TIMESTAMP '2024-07-01'
    GROUP BY 1
),
items AS (SELECT DISTINCT item_id, file_id, removed_at FROM file_items),
pairs AS (
    SELECT m.first_notice_at, m.removed_at AS match_removed,
           i.removed_at >= TIMESTAMP '2024-06-24' AND i.removed_at < TIMESTAMP '2024-07-01' AS item_gone
    FROM m JOIN items i ON i.file_id = m.file_id
    WHERE m.created_at >= TIMESTAMP '2024-06-24' AND m.created_at < TIMESTAMP '2024-07-01' AND m.file_id <> 0
),
l AS (
    SELECT 'cyberlocker' AS channel, count(*) AS total, count(*) FILTER (WHERE item_gone) AS removed,
           avg(CASE WHEN item_gone THEN (epoch_us(match_removed) - epoch_us(first_notice_at)) / 1000000.0 ELSE 0 END)
               FILTER (WHERE first_notice_at IS NOT NULL AND (NOT coalesce(item_gone, false) OR match_removed IS NOT NULL)) AS mean_seconds
    FROM pairs
)
SELECT channel, total, removed, removed / total AS removed_share, mean_seconds FROM h
UNION ALL
SELECT channel, total, removed, removed / total, mean_seconds FROM l WHERE total > 0
