-- Older P2P layout per business day (UTC-8) and title: peer rows, hashes summed over ISPs, p2p matches.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
p AS (SELECT *, coalesce(regexp_replace(lower(trim(isp)), ' llc$', ''), 'unknown') AS lab FROM peer_sightings),
seen AS (
    SELECT CAST(seen_at - INTERVAL 8 HOUR AS DATE) AS day, title_id, lab, count(*) AS n, count(DISTINCT content_key) AS h
    FROM p GROUP BY 1, 2, 3
),
noticed AS (
    SELECT CAST(first_notice_at - INTERVAL 8 HOUR AS DATE) AS day, title_id, lab, count(*) AS n,
           count(DISTINCT content_key) AS h
    FROM p WHERE first_notice_at IS NOT NULL GROUP BY 1, 2, 3
),
found AS (
    SELECT CAST(c.created_at - INTERVAL 8 HOUR AS DATE) AS day, c.title_id, count(*) AS n, sum(c.clip_seconds) AS d
    FROM cur c JOIN sites s ON s.site_id = c.site_id
    WHERE lower(trim(s.channel)) = 'p2p' AND c.classification = 2 GROUP BY 1, 2
),
u AS (
    SELECT day, title_id, n AS all_ips, 0 AS noticed_ips, h AS all_hashes, 0 AS noticed_hashes, 0 AS matches, 0 AS duration_seconds FROM seen
    UNION ALL SELECT day, title_id, 0, n, 0, h, 0, 0 FROM noticed
    UNION ALL SELECT day, title_id, 0, 0, 0, 0, n, d FROM found
)
SELECT day, title_id, sum(all_ips) AS all_ips, sum(noticed_ips) AS noticed_ips, sum(all_hashes) AS all_hashes,
       sum(noticed_hashes) AS noticed_hashes, sum(matches) AS matches, sum(duration_seconds) AS duration_seconds
FROM u GROUP BY 1, 2
HAVING sum(all_ips) <> 0 OR sum(noticed_ips) <> 0 OR sum(all_hashes) <> 0 OR sum(noticed_hashes) <> 0
    OR sum(matches) <> 0 OR sum(duration_seconds) <> 0
