-- Rows dated 2024-06-30 (UTC) in every source table.
SELECT 'has_data' AS "check", 'matches' AS subject, DATE '2024-06-30' AS period, CAST(count(*) AS DOUBLE) AS value, count(*) > 0 AS passed FROM matches WHERE CAST(created_at AS DATE) = DATE '2024-06-30'
UNION ALL
SELECT 'has_data' AS "check", 'links' AS subject, DATE '2024-06-30' AS period, CAST(count(*) AS DOUBLE) AS value, count(*) > 0 AS passed FROM links WHERE CAST(created_at AS DATE) = DATE '2024-06-30'
UNION ALL
SELECT 'has_data' AS "check", 'notices' AS subject, DATE '2024-06-30' AS period, CAST(count(*) AS DOUBLE) AS value, count(*) > 0 AS passed FROM notices WHERE CAST(sent_at AS DATE) = DATE '2024-06-30'
UNION ALL
SELECT 'has_data' AS "check", 'peer_sightings' AS subject, DATE '2024-06-30' AS period, CAST(count(*) AS DOUBLE) AS value, count(*) > 0 AS passed FROM peer_sightings WHERE CAST(seen_at AS DATE) = DATE '2024-06-30'
UNION ALL
SELECT 'has_data' AS "check", 'view_history' AS subject, DATE '2024-06-30' AS period, CAST(count(*) AS DOUBLE) AS value, count(*) > 0 AS passed FROM view_history WHERE CAST(observed_at AS DATE) = DATE '2024-06-30'
UNION ALL
SELECT 'has_data' AS "check", 'estimate_docs' AS subject, DATE '2024-06-30' AS period, CAST(count(*) AS DOUBLE) AS value, count(*) > 0 AS passed FROM estimate_docs WHERE CAST(day AS DATE) = DATE '2024-06-30'
UNION ALL
SELECT 'has_data' AS "check", 'tasks' AS subject, DATE '2024-06-30' AS period, CAST(count(*) AS DOUBLE) AS value, count(*) > 0 AS passed FROM tasks WHERE CAST(created_at AS DATE) = DATE '2024-06-30'
