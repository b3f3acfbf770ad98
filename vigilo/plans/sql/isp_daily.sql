-- P2P daily fact by business day (UTC-8), title, ISP label, country and flags: sighting rows and distinct hashes.
WITH p AS (
    SELECT *, coalesce(regexp_replace(lower(trim(isp)), ' llc$', ''), 'unknown') AS lab,
           coalesce(upper(trim(country_code)), 'unknown') AS cc
    FROM peer_sightings
),
e AS (
    SELECT CAST(seen_at - INTERVAL 8 HOUR AS DATE) AS day, title_id, lab, cc, false AS noticed, content_key FROM p
    UNION ALL
    SELECT CAST(first_notice_at - INTERVAL 8 HOUR AS DATE), title_id, lab, cc, true, content_key FROM p
    WHERE first_notice_at IS NOT NULL
)
SELECT e.day, e.title_id, e.lab AS isp, e.cc AS country_code,
       e.cc = 'US' AND (contains(e.lab, 'northwire') OR contains(e.lab, 'bluepeak') OR contains(e.lab, 'ridgeline')
                        OR contains(e.lab, 'coastal fiber') OR contains(e.lab, 'skyreach')) AS cas,
       e.cc = 'US' AS us, e.noticed, count(*) AS ips, count(DISTINCT e.content_key) AS hashes, t.tier AS max_tier
FROM e LEFT JOIN titles t ON t.title_id = e.title_id
GROUP BY e.day, e.title_id, e.lab, e.cc, e.noticed, t.tier
