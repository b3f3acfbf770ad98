-- P2P ISP report, June 2024 (UTC-8): top 10 ISPs outside the US, in the US without CAS, all CAS brands, top 10 countries.
WITH p AS (
    SELECT coalesce(regexp_replace(lower(trim(isp)), ' llc$', ''), 'unknown') AS isp,
           coalesce(upper(trim(country_code)), 'unknown') AS country
    FROM peer_sightings
    WHERE first_notice_at >= TIMESTAMP '2024-06-01 08:00:00' AND first_notice_at < TIMESTAMP '2024-07-01 08:00:00'
),
b AS (
    SELECT *, CASE WHEN country <> 'US' THEN NULL
                   WHEN contains(isp, 'northwire') THEN 'northwire' WHEN contains(isp, 'bluepeak') THEN 'bluepeak'
                   WHEN contains(isp, 'ridgeline') THEN 'ridgeline' WHEN contains(isp, 'coastal fiber') THEN 'coastal fiber'
                   WHEN contains(isp, 'skyreach') THEN 'skyreach' END AS brand
    FROM p
),
per_label AS (
    SELECT 'non_us' AS segment, isp AS label, count(*) AS ips FROM b WHERE country <> 'US' GROUP BY 2
    UNION ALL SELECT 'us_non_cas', isp, count(*) FROM b WHERE country = 'US' AND brand IS NULL GROUP BY 2
    UNION ALL SELECT 'cas', brand, count(*) FROM b WHERE brand IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'countries', country, count(*) FROM b GROUP BY 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY segment ORDER BY ips DESC, label) AS pos FROM per_label WHERE label <> 'unknown'
),
segs AS (SELECT unnest(['non_us', 'us_non_cas', 'cas', 'countries']) AS segment),
tot AS (SELECT s.segment, coalesce(sum(r.ips), 0) AS n FROM segs s LEFT JOIN per_label r ON r.segment = s.segment GROUP BY 1),
top_sum AS (SELECT s.segment, coalesce(sum(r.ips), 0) AS n FROM segs s LEFT JOIN ranked r ON r.segment = s.segment AND r.pos <= 10 GROUP BY 1)
SELECT segment, 'top' AS row_kind, CAST(pos AS INTEGER) AS position, label, ips, ips * 0.8 AS downloads FROM ranked WHERE pos <= 10
UNION ALL
SELECT t.segment, 'other', NULL, NULL, t.n - s.n, (t.n - s.n) * 0.8 FROM tot t JOIN top_sum s ON s.segment = t.segment
WHERE t.segment <> 'cas'
UNION ALL
SELECT segment, 'total', NULL, NULL, n, n * 0.8 FROM tot
