-- Match counts and views per canonical title name, unmapped names kept, merged case-insensitively.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
aliases AS (SELECT lower(trim(raw)) AS k, min(canonical) AS canonical FROM title_aliases GROUP BY 1),
n AS (
    SELECT lower(coalesce(a.canonical, trim(c.title))) AS title, c.view_count
    FROM cur c LEFT JOIN aliases a ON a.k = lower(trim(c.title)) WHERE c.title IS NOT NULL
)
SELECT title, count(*) AS matches, sum(coalesce(view_count, 0)) AS views FROM n GROUP BY 1
