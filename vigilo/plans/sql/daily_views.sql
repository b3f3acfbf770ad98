-- Views gained per business day (UTC-8), ugc or hybrid site and title name, merged with platform claims.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
aliases AS (SELECT lower(trim(raw)) AS k, min(canonical) AS canonical FROM title_aliases GROUP BY 1),
m AS (
    SELECT c.match_id, c.site_id, c.classification,
           lower(coalesce(a.canonical, trim(c.title), t.title)) AS title_name
    FROM cur c JOIN sites s ON s.site_id = c.site_id
    LEFT JOIN aliases a ON a.k = lower(trim(c.title))
    LEFT JOIN titles t ON t.title_id = c.title_id
    WHERE lower(trim(s.channel)) IN ('ugc', 'hybrid')
),
r AS (
    SELECT match_id, CAST(observed_at - INTERVAL 8 HOUR AS DATE) AS day, max(view_count) AS mx
    FROM view_history WHERE view_count IS NOT NULL GROUP BY 1, 2
),
g AS (
    SELECT r.match_id, r.day,
           greatest(r.mx - coalesce((SELECT max(r2.mx) FROM r r2 WHERE r2.match_id = r.match_id AND r2.day < r.day), 0), 0) AS gained
    FROM r
),
v AS (
    SELECT g.day, m.site_id, m.title_name AS title, sum(g.gained) AS views,
           coalesce(sum(g.gained) FILTER (WHERE m.classification = 2), 0) AS infringing_views
    FROM g JOIN m ON m.match_id = g.match_id GROUP BY 1, 2, 3
),
docs AS (SELECT DISTINCT ON (doc_id) * FROM estimate_docs WHERE lower(trim(kind)) = 'cms'),
c AS (
    SELECT d.day, d.site_id, lower(coalesce(a.canonical, trim(d.title))) AS title,
           coalesce(sum(d.cms.claims), 0) AS claims, coalesce(sum(d.cms.claim_views), 0) AS claim_views
    FROM docs d JOIN sites s ON s.site_id = d.site_id AND lower(trim(s.channel)) IN ('ugc', 'hybrid')
    LEFT JOIN aliases a ON a.k = lower(trim(d.title))
    GROUP BY 1, 2, 3
),
u AS (
    SELECT day, site_id, title, views, infringing_views, 0 AS claims, 0 AS claim_views FROM v
    UNION ALL
    SELECT day, site_id, title, 0, 0, claims, claim_views FROM c
)
SELECT day, site_id, title, sum(views) AS views, sum(infringing_views) AS infringing_views,
       sum(claims) AS claims, sum(claim_views) AS claim_views
FROM u GROUP BY 1, 2, 3
