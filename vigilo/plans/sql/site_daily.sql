-- Per hosting site and business day (UTC-8): units and infringing units by created day, removals by removal day,
-- with domain, host country and the rank on the latest global snapshot day on or before the day.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
aliases AS (SELECT lower(trim(raw)) AS k, min(canonical) AS canonical FROM title_aliases GROUP BY 1),
m AS (
    SELECT c.*, lower(trim(s.channel)) AS channel
    FROM cur c JOIN sites s ON s.site_id = c.site_id
    WHERE lower(trim(s.channel)) IN ('ugc', 'cyberlocker', 'hybrid')
),
items AS (SELECT DISTINCT item_id, file_id FROM file_items),
units AS (
    SELECT m.* FROM m WHERE channel = 'ugc' OR (channel = 'hybrid' AND coalesce(file_id, 0) = 0)
    UNION ALL
    SELECT m.* FROM m JOIN items i ON i.file_id = m.file_id WHERE m.file_id <> 0 AND m.channel IN ('cyberlocker', 'hybrid')
),
created AS (
    SELECT CAST(created_at - INTERVAL 8 HOUR AS DATE) AS day, site_id, count(*) AS units,
           count(*) FILTER (WHERE classification = 2) AS infringing_units, 0 AS removed_units, 0 AS minutes
    FROM units GROUP BY 1, 2
),
gone AS (
    SELECT CAST(removed_at - INTERVAL 8 HOUR AS DATE) AS day, site_id, 0, 0, count(*),
           sum(trunc((epoch_us(removed_at) - epoch_us(first_notice_at)) / 60000000.0))
    FROM units WHERE classification = 2 AND notice_count > 0 AND first_notice_at < removed_at GROUP BY 1, 2
),
f AS (
    SELECT day, site_id, sum(units) AS units, sum(infringing_units) AS infringing_units,
           sum(removed_units) AS removed_units, sum(minutes) AS minutes
    FROM (SELECT * FROM created UNION ALL SELECT * FROM gone) GROUP BY 1, 2
)
SELECT f.day, f.site_id, lower(trim(s.channel)) AS channel, s.domain, s.country_code, f.units, f.infringing_units,
       f.removed_units, f.minutes,
       (SELECT CASE WHEN min(r.rank) <> 0 THEN min(r.rank) END FROM site_ranks r
         WHERE r.site_id = f.site_id AND r.day = (SELECT max(r2.day) FROM site_ranks r2 WHERE r2.day <= f.day)) AS rank
FROM f JOIN sites s ON s.site_id = f.site_id
WHERE s.country_code IS NOT NULL AND lower(trim(s.channel)) IN ('ugc', 'cyberlocker', 'hybrid')
