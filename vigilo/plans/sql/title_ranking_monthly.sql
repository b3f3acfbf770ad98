-- Top 5 titles per hosting channel and P2P segment, June 2024 on the UTC-8 business clock, with Other and Total.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
aliases AS (SELECT lower(trim(raw)) AS k, min(canonical) AS canonical FROM title_aliases GROUP BY 1),
m AS (
    SELECT c.*, lower(trim(s.channel)) AS channel,
           lower(coalesce(a.canonical, trim(c.title), t.title)) AS title_name
    FROM cur c JOIN sites s ON s.site_id = c.site_id
    LEFT JOIN aliases a ON a.k = lower(trim(c.title))
    LEFT JOIN titles t ON t.title_id = c.title_id
    WHERE c.tenant_id = 1 AND c.classification = 2 AND lower(trim(s.channel)) IN ('ugc', 'cyberlocker', 'hybrid')
      AND c.first_notice_at >= TIMESTAMP '2024-06-01 08:00:00' AND c.first_notice_at < TIMESTAMP '2024-07-01 08:00:00'
),
items AS (SELECT DISTINCT item_id, file_id FROM file_items),
units AS (
    SELECT channel, title_name FROM m WHERE channel IN ('ugc', 'hybrid')
    UNION ALL
    SELECT m.channel, m.title_name FROM m JOIN items i ON i.file_id = m.file_id
    WHERE m.channel = 'cyberlocker' AND m.file_id <> 0
),
p AS (
    SELECT lower(t.title) AS title_name,
           coalesce(upper(trim(ps.country_code)) = 'US', false) AS us,
           coalesce(upper(trim(ps.country_code)) = 'US', false) AND (
               contains(coalesce(lower(trim(ps.isp)), ''), 'northwire') OR contains(coalesce(lower(trim(ps.isp)), ''), 'bluepeak')
               OR contains(coalesce(lower(trim(ps.isp)), ''), 'ridgeline') OR contains(coalesce(lower(trim(ps.isp)), ''), 'coastal fiber')
               OR contains(coalesce(lower(trim(ps.isp)), ''), 'skyreach')) AS cas
    FROM peer_sightings ps LEFT JOIN titles t ON t.title_id = ps.title_id
    WHERE ps.first_notice_at >= TIMESTAMP '2024-06-01 08:00:00' AND ps.first_notice_at < TIMESTAMP '2024-07-01 08:00:00'
),
per_title AS (
    SELECT channel AS segment, title_name AS title, count(*) AS infringing FROM units GROUP BY 1, 2
    UNION ALL SELECT 'p2p_global', title_name, count(*) FROM p GROUP BY 2
    UNION ALL SELECT 'p2p_non_us', title_name, count(*) FROM p WHERE NOT us GROUP BY 2
    UNION ALL SELECT 'p2p_us_non_cas', title_name, count(*) FROM p WHERE us AND NOT cas GROUP BY 2
    UNION ALL SELECT 'p2p_us_cas', title_name, count(*) FROM p WHERE cas GROUP BY 2
),
ranked AS (
    SELECT *, CASE WHEN title <> 'unknown' THEN row_number() OVER (PARTITION BY segment ORDER BY coalesce(title, 'unknown') = 'unknown', infringing DESC, title) END AS pos FROM per_title
),
segs AS (SELECT unnest(['ugc', 'cyberlocker', 'hybrid', 'p2p_global', 'p2p_non_us', 'p2p_us_non_cas', 'p2p_us_cas']) AS segment),
tot AS (SELECT s.segment, coalesce(sum(r.infringing), 0) AS n FROM segs s LEFT JOIN ranked r ON r.segment = s.segment GROUP BY 1),
top_sum AS (SELECT s.segment, coalesce(sum(r.infringing), 0) AS n FROM segs s LEFT JOIN ranked r ON r.segment = s.segment AND r.pos <= 5 GROUP BY 1)
SELECT segment, 'top' AS row_kind, CAST(pos AS INTEGER) AS position, title, infringing FROM ranked WHERE pos <= 5
UNION ALL
SELECT t.segment, 'other', NULL, NULL, t.n - s.n FROM tot t JOIN top_sum s ON s.segment = t.segment
UNION ALL
SELECT segment, 'total', NULL, NULL, n FROM tot
