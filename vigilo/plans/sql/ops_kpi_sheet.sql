-- Operations KPI sheet: one row per metric and UTC day from 2024-05-31 to 2024-06-30, all tenants.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
m AS (SELECT c.*, lower(trim(s.channel)) AS channel FROM cur c JOIN sites s ON s.site_id = c.site_id),
e AS (
    SELECT 'matches_' || channel AS metric, CAST(created_at AS DATE) AS day FROM m WHERE channel IN ('ugc', 'cyberlocker', 'hybrid', 'p2p')
    UNION ALL SELECT 'notices_' || channel, CAST(first_notice_at AS DATE) FROM m WHERE channel IN ('ugc', 'cyberlocker', 'hybrid', 'p2p')
    UNION ALL SELECT 'matches_hosting', CAST(created_at AS DATE) FROM m WHERE channel IN ('ugc', 'cyberlocker', 'hybrid')
    UNION ALL SELECT 'notices_hosting', CAST(first_notice_at AS DATE) FROM m WHERE channel IN ('ugc', 'cyberlocker', 'hybrid')
    UNION ALL SELECT 'p2p_ips', CAST(seen_at AS DATE) FROM peer_sightings
    UNION ALL SELECT 'p2p_notices', CAST(first_notice_at AS DATE) FROM peer_sightings
),
metrics AS (
    SELECT unnest(['matches_ugc', 'matches_cyberlocker', 'matches_hybrid', 'matches_p2p', 'notices_ugc', 'notices_cyberlocker',
                   'notices_hybrid', 'notices_p2p', 'matches_hosting', 'notices_hosting', 'p2p_ips', 'p2p_notices']) AS metric
),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-05-31', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT mt.metric, d.day, (SELECT count(*) FROM e WHERE e.metric = mt.metric AND e.day = d.day) AS value
FROM metrics mt CROSS JOIN days d
