-- Periods in which a match kept its status and classification, from all its versions.
WITH v AS (
    SELECT DISTINCT match_id, updated_at, classification,
           CASE WHEN removed_at IS NOT NULL THEN 'removed' WHEN notice_count = 0 AND NOT coalesce(queued, false) THEN 'active'
                WHEN notice_count > 0 THEN 'sent' WHEN coalesce(queued, false) THEN 'queued' WHEN coalesce(rule_applied, false) THEN 'filtered' ELSE '' END AS status
    FROM matches
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at)
              - row_number() OVER (PARTITION BY match_id, status, classification ORDER BY updated_at) AS island FROM v
),
periods AS (SELECT match_id, min(updated_at) AS valid_from, status, classification, count(*) AS versions FROM numbered GROUP BY match_id, status, classification, island)
SELECT match_id, valid_from, lead(valid_from) OVER (PARTITION BY match_id ORDER BY valid_from) AS valid_to, status, classification, versions FROM periods
