-- Per watched site (1-12) for matches created in June 2024 (UTC-8): timings, notices by round, removal ratio.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
m AS (
    SELECT * FROM cur WHERE site_id BETWEEN 1 AND 12 AND classification = 2
      AND created_at >= TIMESTAMP '2024-06-01 08:00:00' AND created_at < TIMESTAMP '2024-07-01 08:00:00'
),
a AS (
    SELECT site_id, count(*) AS n,
           avg((epoch_us(first_notice_at) - epoch_us(created_at)) / 3600000000.0) FILTER (WHERE notice_count > 0) AS htn,
           avg((epoch_us(removed_at) - epoch_us(first_notice_at)) / 3600000000.0)
               FILTER (WHERE notice_count > 0 AND removed_at IS NOT NULL) AS htr,
           count(*) FILTER (WHERE notice_count > 0 AND removed_at IS NOT NULL) AS removed,
           count(*) FILTER (WHERE notice_count > 0 AND removed_at IS NULL) AS not_removed
    FROM m GROUP BY 1
),
r AS (
    SELECT m.site_id,
           count(DISTINCT n.notice_id) FILTER (WHERE lower(trim(n.subject)) LIKE 'dmca%') AS r1,
           count(DISTINCT n.notice_id) FILTER (WHERE lower(trim(n.subject)) LIKE '2nd%') AS r2,
           count(DISTINCT n.notice_id) FILTER (WHERE lower(trim(n.subject)) LIKE '3rd%') AS r3
    FROM notices n JOIN m ON m.match_id = n.match_id GROUP BY 1
)
SELECT s.site_id, coalesce(a.n, 0) AS count, a.htn AS hours_to_notice, a.htr AS hours_to_removal,
       coalesce(r.r1, 0) AS first, coalesce(r.r2, 0) AS second, coalesce(r.r3, 0) AS third,
       coalesce(a.removed, 0) AS removed, coalesce(a.not_removed, 0) AS not_removed,
       CASE WHEN coalesce(a.not_removed, 0) > 0 THEN 100.0 * a.removed / a.not_removed END AS ratio
FROM (SELECT range AS site_id FROM range(1, 13)) s
LEFT JOIN a ON a.site_id = s.site_id LEFT JOIN r ON r.site_id = s.site_id
