-- Noticed infringing matches per family: each name joins the shortest name whose words it contains side by side.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
aliases AS (SELECT lower(trim(raw)) AS k, min(canonical) AS canonical FROM title_aliases GROUP BY 1),
m AS (
    SELECT array_to_string(regexp_extract_all(lower(coalesce(a.canonical, trim(c.title), t.title)), '[\p{L}\p{M}\p{N}]+'), ' ') AS name, c.removed_at
    FROM cur c LEFT JOIN aliases a ON a.k = lower(trim(c.title)) LEFT JOIN titles t ON t.title_id = c.title_id
    WHERE c.classification = 2 AND c.notice_count > 0
),
names AS (SELECT name, count(*) AS noticed, count(removed_at) AS removed FROM m WHERE name <> '' GROUP BY 1),
families AS (
    SELECT a.name, a.noticed, a.removed, b.name AS family,
           row_number() OVER (PARTITION BY a.name ORDER BY len(string_split(b.name, ' ')), instr(' ' || a.name || ' ', ' ' || b.name || ' ')) AS place
    FROM names a JOIN names b ON contains(' ' || a.name || ' ', ' ' || b.name || ' ')
)
SELECT family, count(*) AS names, sum(noticed) AS noticed, sum(removed) AS removed FROM families WHERE place = 1 GROUP BY 1
