-- Per site: removals of infringing copies, those followed by a new copy of the title, and the mean hours until it.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1 AND classification = 2
),
gaps AS (
    SELECT r.match_id, r.site_id, r.title_id, r.removed_at, min(c.created_at) AS next_at
    FROM cur r LEFT JOIN cur c ON c.site_id = r.site_id AND c.title_id = r.title_id AND c.created_at > r.removed_at
    WHERE r.removed_at >= r.created_at
    GROUP BY ALL
)
SELECT site_id, count(*) AS removals, count(next_at) AS followed,
       count(DISTINCT title_id) FILTER (WHERE next_at IS NOT NULL) AS titles,
       avg((epoch_us(next_at) - epoch_us(removed_at)) / 3600000000.0) AS mean_hours
FROM gaps GROUP BY 1
