-- Matches of site 1 created in June 2024 (UTC) with their notice times shifted five hours back.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1 AND site_id = 1
      AND created_at >= TIMESTAMP '2024-06-01 00:00:00' AND created_at < TIMESTAMP '2024-07-01 00:00:00'
),
nt AS (
    SELECT match_id, list_sort(list_distinct(list(strftime(sent_at - INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S')))) AS times
    FROM notices WHERE lower(trim(status)) IN ('sent', 'saved', 'removed', 'submitted') GROUP BY 1
)
SELECT c.match_id,
       CASE WHEN c.removed_at IS NOT NULL THEN 'removed'
            WHEN c.notice_count = 0 AND NOT coalesce(c.queued, false) THEN 'active'
            WHEN c.notice_count > 0 THEN 'sent'
            WHEN coalesce(c.queued, false) THEN 'queued'
            WHEN coalesce(c.rule_applied, false) THEN 'filtered' ELSE '' END AS status,
       CASE WHEN len(nt.times) > 0 THEN array_to_string(nt.times, ',') END AS notice_times,
       coalesce(len(nt.times), 0) AS notices,
       c.created_at - INTERVAL 5 HOUR AS created_local
FROM cur c LEFT JOIN nt ON nt.match_id = c.match_id
