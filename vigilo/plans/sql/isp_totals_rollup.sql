-- Noticed peer sightings of June 2024 (UTC) by country and ISP, with country subtotals and a grand total.
WITH p AS (
    SELECT coalesce(upper(trim(country_code)), 'unknown') AS country,
           coalesce(regexp_replace(lower(trim(isp)), ' llc$', ''), 'unknown') AS isp, content_key
    FROM peer_sightings
    WHERE first_notice_at >= TIMESTAMP '2024-06-01 00:00:00' AND first_notice_at < TIMESTAMP '2024-07-01 00:00:00'
)
SELECT country, isp, count(*) AS ips, count(DISTINCT content_key) AS hashes FROM p GROUP BY 1, 2
UNION ALL
SELECT country, 'all', count(*), count(DISTINCT content_key) FROM p GROUP BY 1
UNION ALL
SELECT 'all', 'all', count(*), count(DISTINCT content_key) FROM p
