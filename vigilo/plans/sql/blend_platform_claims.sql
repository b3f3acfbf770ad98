-- Platform claims added to removals of the June 2024 ugc site ranking, capped at 97% of infringing on overflow.
WITH ranking AS (
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
m AS (
    SELECT c.*, lower(trim(s.channel)) AS channel, s.name AS site, s.country_code AS site_country
    FROM cur c JOIN sites s ON s.site_id = c.site_id
    WHERE c.tenant_id = 1 AND c.classification = 2
      AND c.first_notice_at >= TIMESTAMP '2024-06-01 08:00:00' AND c.first_notice_at < TIMESTAMP '2024-07-01 08:00:00'
      AND lower(trim(s.channel)) IN ('ugc', 'cyberlocker', 'hybrid')
),
items AS (SELECT DISTINCT item_id, file_id FROM file_items),
units AS (
    SELECT channel, site_id, first_notice_at, removed_at FROM m WHERE channel IN ('ugc', 'hybrid')
    UNION ALL
    SELECT m.channel, m.site_id, m.first_notice_at, m.removed_at
    FROM m JOIN items i ON i.file_id = m.file_id
    WHERE m.channel = 'cyberlocker' AND m.file_id <> 0
),
unit_sums AS (
    SELECT channel, site_id, count(*) AS infringing,
           count(*) FILTER (WHERE removed_at IS NOT NULL) AS removed,
           coalesce(sum(trunc((epoch_us(removed_at) - epoch_us(first_notice_at)) / 60000000.0))
                    FILTER (WHERE removed_at IS NOT NULL), 0) AS minutes
    FROM units GROUP BY channel, site_id
),
view_sums AS (
    SELECT channel, site_id, sum(coalesce(view_count, 0)) AS views FROM m
    WHERE channel IN ('ugc', 'hybrid') OR EXISTS (SELECT 1 FROM items i WHERE i.file_id = m.file_id)
    GROUP BY channel, site_id
),
per_site AS (
    SELECT u.channel, u.site_id, s.name AS site, s.country_code, u.infringing, u.removed, u.minutes, v.views
    FROM unit_sums u JOIN view_sums v ON v.channel = u.channel AND v.site_id = u.site_id
    JOIN sites s ON s.site_id = u.site_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY channel ORDER BY infringing DESC, site, site_id) AS pos FROM per_site
),
snap AS (SELECT max(day) AS d FROM site_ranks WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'),
ranks AS (
    SELECT r.site_id, min(CASE WHEN r.rank <> 0 THEN r.rank END) AS rank
    FROM site_ranks r, snap WHERE r.day = snap.d GROUP BY r.site_id
),
channels AS (SELECT unnest(['ugc', 'cyberlocker', 'hybrid']) AS channel),
totals AS (
    SELECT c.channel, coalesce(sum(p.infringing), 0) AS infringing, coalesce(sum(p.removed), 0) AS removed,
           coalesce(sum(p.minutes), 0) AS minutes, coalesce(sum(p.views), 0) AS views
    FROM channels c LEFT JOIN per_site p ON p.channel = c.channel GROUP BY c.channel
),
tops AS (
    SELECT c.channel, coalesce(sum(p.infringing), 0) AS infringing, coalesce(sum(p.removed), 0) AS removed,
           coalesce(sum(p.minutes), 0) AS minutes, coalesce(sum(p.views), 0) AS views
    FROM channels c LEFT JOIN ranked p ON p.channel = c.channel AND p.pos <= 10 GROUP BY c.channel
)
SELECT r.channel, 'top' AS row_kind, CAST(r.pos AS INTEGER) AS position, r.site_id, r.site,
       CAST(r.infringing AS BIGINT) AS infringing, CAST(r.removed AS BIGINT) AS removed,
       CAST(r.minutes AS BIGINT) AS minutes, CAST(r.views AS BIGINT) AS views, r.country_code, k.rank
FROM ranked r LEFT JOIN ranks k ON k.site_id = r.site_id WHERE r.pos <= 10
UNION ALL
SELECT t.channel, 'other', NULL, NULL, NULL, CAST(t.infringing - p.infringing AS BIGINT),
       CAST(t.removed - p.removed AS BIGINT), CAST(t.minutes - p.minutes AS BIGINT), CAST(t.views - p.views AS BIGINT),
       NULL, NULL
FROM totals t JOIN tops p ON p.channel = t.channel
UNION ALL
SELECT channel, 'total', NULL, NULL, NULL, CAST(infringing AS BIGINT), CAST(removed AS BIGINT), CAST(minutes AS BIGINT),
       CAST(views AS BIGINT), NULL, NULL
FROM totals
),
docs AS (SELECT DISTINCT ON (doc_id) * FROM estimate_docs WHERE lower(trim(kind)) = 'cms'),
claims AS (
    SELECT site_id, sum(cms.claims) AS claims FROM docs
    WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' GROUP BY 1
),
r AS (
    SELECT ranking.site_id, ranking.infringing, ranking.removed AS removed_raw, coalesce(c.claims, 0) AS claims
    FROM ranking LEFT JOIN claims c ON c.site_id = ranking.site_id
    WHERE ranking.channel = 'ugc' AND ranking.row_kind = 'top'
)
SELECT site_id, infringing, removed_raw, claims,
       CASE WHEN removed_raw + claims > infringing THEN CAST(round(0.97 * infringing) AS BIGINT)
            ELSE removed_raw + claims END AS removed,
       removed_raw + claims > infringing AS capped
FROM r
