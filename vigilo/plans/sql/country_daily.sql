-- Per business day (UTC-8), country and title: hosted matches by host country, peer rows by peer country, no CAS.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
hosted AS (
    SELECT CAST(c.created_at - INTERVAL 8 HOUR AS DATE) AS day, coalesce(upper(trim(s.country_code)), 'unknown') AS cc,
           lower(t.title) AS title, count(*) AS matches, count(*) FILTER (WHERE c.classification = 2) AS infringing
    FROM cur c JOIN sites s ON s.site_id = c.site_id LEFT JOIN titles t ON t.title_id = c.title_id
    WHERE lower(trim(s.channel)) IN ('ugc', 'cyberlocker', 'hybrid')
    GROUP BY 1, 2, 3
),
p AS (
    SELECT ps.*, coalesce(upper(trim(ps.country_code)), 'unknown') AS cc, lower(t.title) AS title
    FROM peer_sightings ps LEFT JOIN titles t ON t.title_id = ps.title_id
    WHERE NOT (coalesce(upper(trim(ps.country_code)) = 'US', false) AND (
        contains(coalesce(lower(trim(ps.isp)), ''), 'northwire') OR contains(coalesce(lower(trim(ps.isp)), ''), 'bluepeak')
        OR contains(coalesce(lower(trim(ps.isp)), ''), 'ridgeline') OR contains(coalesce(lower(trim(ps.isp)), ''), 'coastal fiber')
        OR contains(coalesce(lower(trim(ps.isp)), ''), 'skyreach')))
),
u AS (
    SELECT day, cc, title, matches, infringing, 0 AS all_ips, 0 AS noticed_ips FROM hosted
    UNION ALL
    SELECT CAST(seen_at - INTERVAL 8 HOUR AS DATE), cc, title, 0, 0, 1, 0 FROM p
    UNION ALL
    SELECT CAST(first_notice_at - INTERVAL 8 HOUR AS DATE), cc, title, 0, 0, 0, 1 FROM p WHERE first_notice_at IS NOT NULL
)
SELECT day, cc AS country_code, title, sum(matches) AS matches, sum(infringing) AS infringing,
       sum(all_ips) AS all_ips, sum(noticed_ips) AS noticed_ips
FROM u GROUP BY 1, 2, 3
HAVING sum(matches) <> 0 OR sum(infringing) <> 0 OR sum(all_ips) <> 0 OR sum(noticed_ips) <> 0
