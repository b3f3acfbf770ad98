-- Per channel and class (infringing by first notice, second class by creation), June 2024 (UTC-8):
-- top 10 sites by units with Other and Total; lockers count items and use the item's removal time.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
aliases AS (SELECT lower(trim(raw)) AS k, min(canonical) AS canonical FROM title_aliases GROUP BY 1),
m AS (
    SELECT c.*, lower(trim(s.channel)) AS channel, s.name AS site,
           CASE WHEN c.classification = 2 AND c.first_notice_at >= TIMESTAMP '2024-06-01 08:00:00'
                     AND c.first_notice_at < TIMESTAMP '2024-07-01 08:00:00' THEN 'infringing'
                WHEN c.classification IN (23, 63) AND c.created_at >= TIMESTAMP '2024-06-01 08:00:00'
                     AND c.created_at < TIMESTAMP '2024-07-01 08:00:00' THEN 'second' END AS class
    FROM cur c JOIN sites s ON s.site_id = c.site_id
    WHERE lower(trim(s.channel)) IN ('ugc', 'cyberlocker', 'hybrid')
),
items AS (SELECT DISTINCT item_id, file_id, removed_at FROM file_items),
units AS (
    SELECT m.channel, m.class, m.site_id, m.site, m.title_id, CASE WHEN m.removed_at IS NOT NULL THEN 1 ELSE 0 END AS removed
    FROM m WHERE m.class IS NOT NULL AND m.channel IN ('ugc', 'hybrid')
    UNION ALL
    SELECT m.channel, m.class, m.site_id, m.site, m.title_id, CASE WHEN i.removed_at IS NOT NULL THEN 1 ELSE 0 END
    FROM m JOIN items i ON i.file_id = m.file_id
    WHERE m.class IS NOT NULL AND m.channel = 'cyberlocker' AND m.file_id <> 0
),
per_site AS (SELECT channel, class, site_id, site, count(*) AS units, sum(removed) AS removed FROM units GROUP BY 1, 2, 3, 4),
ranked AS (SELECT *, row_number() OVER (PARTITION BY channel, class ORDER BY units DESC, site, site_id) AS pos FROM per_site),
segs AS (
    SELECT c.channel, k.class FROM (SELECT unnest(['ugc', 'cyberlocker', 'hybrid']) AS channel) c,
                                   (SELECT unnest(['infringing', 'second']) AS class) k
),
tot AS (
    SELECT s.channel, s.class, coalesce(sum(p.units), 0) AS units, coalesce(sum(p.removed), 0) AS removed
    FROM segs s LEFT JOIN per_site p ON p.channel = s.channel AND p.class = s.class GROUP BY 1, 2
),
top_sum AS (
    SELECT s.channel, s.class, coalesce(sum(p.units), 0) AS units, coalesce(sum(p.removed), 0) AS removed
    FROM segs s LEFT JOIN ranked p ON p.channel = s.channel AND p.class = s.class AND p.pos <= 10 GROUP BY 1, 2
)
SELECT channel, class, 'top' AS row_kind, CAST(pos AS INTEGER) AS position, site_id, units, removed FROM ranked WHERE pos <= 10
UNION ALL
SELECT t.channel, t.class, 'other', NULL, NULL, t.units - s.units, t.removed - s.removed
FROM tot t JOIN top_sum s ON s.channel = t.channel AND s.class = t.class
UNION ALL
SELECT channel, class, 'total', NULL, NULL, units, removed FROM tot
