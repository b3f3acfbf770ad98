-- Removed units by created day, removal day (UTC-8), site and title name, with whole minutes from first notice.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
aliases AS (SELECT lower(trim(raw)) AS k, min(canonical) AS canonical FROM title_aliases GROUP BY 1),
m AS (
    SELECT c.*, lower(trim(s.channel)) AS channel,
           lower(coalesce(a.canonical, trim(c.title), t.title)) AS title_name
    FROM cur c JOIN sites s ON s.site_id = c.site_id
    LEFT JOIN aliases a ON a.k = lower(trim(c.title))
    LEFT JOIN titles t ON t.title_id = c.title_id
    WHERE lower(trim(s.channel)) IN ('ugc', 'cyberlocker', 'hybrid')
      AND c.classification = 2 AND c.notice_count > 0 AND c.first_notice_at < c.removed_at
),
items AS (SELECT DISTINCT item_id, file_id FROM file_items),
units AS (
    SELECT m.* FROM m WHERE channel = 'ugc' OR (channel = 'hybrid' AND coalesce(file_id, 0) = 0)
    UNION ALL
    SELECT m.* FROM m JOIN items i ON i.file_id = m.file_id
    WHERE m.file_id <> 0 AND m.channel IN ('cyberlocker', 'hybrid')
)
SELECT CAST(created_at - INTERVAL 8 HOUR AS DATE) AS created_day,
       CAST(removed_at - INTERVAL 8 HOUR AS DATE) AS removed_day,
       site_id, title_name AS title,
       count(*) AS removed_units,
       sum(trunc((epoch_us(removed_at) - epoch_us(first_notice_at)) / 60000000.0)) AS minutes
FROM units
GROUP BY 1, 2, 3, 4
