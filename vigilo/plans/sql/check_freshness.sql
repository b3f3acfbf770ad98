-- Days from each source table's newest date to 2024-12-31, the day before the run date.
SELECT 'freshness' AS "check", 'matches' AS subject, DATE '2024-12-31' AS period, CAST(date_diff('day', max(CAST(created_at AS DATE)), DATE '2024-12-31') AS DOUBLE) AS value, coalesce(date_diff('day', max(CAST(created_at AS DATE)), DATE '2024-12-31') = 0, false) AS passed FROM matches
UNION ALL
SELECT 'freshness' AS "check", 'links' AS subject, DATE '2024-12-31' AS period, CAST(date_diff('day', max(CAST(created_at AS DATE)), DATE '2024-12-31') AS DOUBLE) AS value, coalesce(date_diff('day', max(CAST(created_at AS DATE)), DATE '2024-12-31') = 0, false) AS passed FROM links
UNION ALL
SELECT 'freshness' AS "check", 'notices' AS subject, DATE '2024-12-31' AS period, CAST(date_diff('day', max(CAST(sent_at AS DATE)), DATE '2024-12-31') AS DOUBLE) AS value, coalesce(date_diff('day', max(CAST(sent_at AS DATE)), DATE '2024-12-31') = 0, false) AS passed FROM notices
UNION ALL
SELECT 'freshness' AS "check", 'peer_sightings' AS subject, DATE '2024-12-31' AS period, CAST(date_diff('day', max(CAST(seen_at AS DATE)), DATE '2024-12-31') AS DOUBLE) AS value, coalesce(date_diff('day', max(CAST(seen_at AS DATE)), DATE '2024-12-31') = 0, false) AS passed FROM peer_sightings
UNION ALL
SELECT 'freshness' AS "check", 'view_history' AS subject, DATE '2024-12-31' AS period, CAST(date_diff('day', max(CAST(observed_at AS DATE)), DATE '2024-12-31') AS DOUBLE) AS value, coalesce(date_diff('day', max(CAST(observed_at AS DATE)), DATE '2024-12-31') = 0, false) AS passed FROM view_history
UNION ALL
SELECT 'freshness' AS "check", 'estimate_docs' AS subject, DATE '2024-12-31' AS period, CAST(date_diff('day', max(CAST(day AS DATE)), DATE '2024-12-31') AS DOUBLE) AS value, coalesce(date_diff('day', max(CAST(day AS DATE)), DATE '2024-12-31') = 0, false) AS passed FROM estimate_docs
UNION ALL
SELECT 'freshness' AS "check", 'tasks' AS subject, DATE '2024-12-31' AS period, CAST(date_diff('day', max(CAST(created_at AS DATE)), DATE '2024-12-31') AS DOUBLE) AS value, coalesce(date_diff('day', max(CAST(created_at AS DATE)), DATE '2024-12-31') = 0, false) AS passed FROM tasks
