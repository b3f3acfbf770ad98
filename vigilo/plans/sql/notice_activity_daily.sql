-- Per watched site (1-12) and business day (UTC-8) of June 2024: found, removed, not removed, notices by round.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1 AND site_id BETWEEN 1 AND 12
),
spine AS (
    SELECT s.site_id, CAST(d.day AS DATE) AS day
    FROM (SELECT range AS site_id FROM range(1, 13)) s,
         (SELECT unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS day) d
),
found AS (
    SELECT site_id, CAST(created_at - INTERVAL 8 HOUR AS DATE) AS day, count(*) AS n
    FROM cur WHERE classification = 2 GROUP BY 1, 2
),
outcome AS (
    SELECT site_id, CAST(first_notice_at - INTERVAL 8 HOUR AS DATE) AS day,
           count(DISTINCT match_id) FILTER (WHERE removed_at IS NOT NULL) AS removed,
           count(DISTINCT match_id) FILTER (WHERE removed_at IS NULL) AS not_removed
    FROM cur WHERE notice_count > 0 GROUP BY 1, 2
),
rounds AS (
    SELECT c.site_id, CAST(n.sent_at - INTERVAL 8 HOUR AS DATE) AS day,
           count(DISTINCT n.notice_id) FILTER (WHERE lower(trim(n.subject)) LIKE 'dmca%') AS r1,
           count(DISTINCT n.notice_id) FILTER (WHERE lower(trim(n.subject)) LIKE '2nd%') AS r2,
           count(DISTINCT n.notice_id) FILTER (WHERE lower(trim(n.subject)) LIKE '3rd%') AS r3
    FROM notices n JOIN cur c ON c.match_id = n.match_id GROUP BY 1, 2
)
SELECT s.site_id, s.day, coalesce(f.n, 0) AS found, coalesce(o.removed, 0) AS removed,
       coalesce(o.not_removed, 0) AS not_removed, coalesce(r.r1, 0) AS first_notices,
       coalesce(r.r2, 0) AS second_notices, coalesce(r.r3, 0) AS third_notices
FROM spine s
LEFT JOIN found f ON f.site_id = s.site_id AND f.day = s.day
LEFT JOIN outcome o ON o.site_id = s.site_id AND o.day = s.day
LEFT JOIN rounds r ON r.site_id = s.site_id AND r.day = s.day
