-- Titles with infringing copies or peers before their release date, and the earliest copy.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
copies AS (
    SELECT t.title_id, count(*) AS copies, count(DISTINCT c.site_id) AS sites,
           min({'at': c.created_at, 'match_id': c.match_id, 'site_id': c.site_id}) AS f
    FROM titles t JOIN cur c ON c.title_id = t.title_id AND c.classification = 2 AND c.created_at < CAST(t.release_date AS TIMESTAMP) GROUP BY 1
),
peers AS (
    SELECT t.title_id, count(DISTINCT p.ip) AS peers FROM titles t JOIN peer_sightings p ON p.title_id = t.title_id AND p.seen_at < CAST(t.release_date AS TIMESTAMP) GROUP BY 1
)
SELECT t.title_id, t.title, t.release_date, coalesce(c.copies, 0) AS copies, coalesce(c.sites, 0) AS sites, coalesce(p.peers, 0) AS peers,
       c.f.match_id AS first_match_id, c.f.site_id AS first_site_id, c.f.at AS first_at, t.release_date - CAST(c.f.at AS DATE) AS lead_days
FROM titles t LEFT JOIN copies c ON c.title_id = t.title_id LEFT JOIN peers p ON p.title_id = t.title_id
WHERE c.copies > 0 OR p.peers > 0
