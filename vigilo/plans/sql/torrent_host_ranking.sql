-- Top 10 torrent hosts by distinct hash for June 2024 (UTC-8), Other and Total recounted from detail.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
aliases AS (SELECT lower(trim(raw)) AS k, min(canonical) AS canonical FROM title_aliases GROUP BY 1),
d AS (
    SELECT lower(split_part(CASE WHEN position('://' IN c.url) > 0 THEN substr(c.url, position('://' IN c.url) + 3)
                                 ELSE c.url END, '/', 1)) AS host,
           c.content_key, c.removed_at
    FROM cur c JOIN sites s ON s.site_id = c.site_id AND lower(trim(s.channel)) = 'p2p'
    WHERE c.classification = 2
      AND c.first_notice_at >= TIMESTAMP '2024-06-01 08:00:00' AND c.first_notice_at < TIMESTAMP '2024-07-01 08:00:00'
),
per_host AS (
    SELECT host, count(DISTINCT content_key) AS hashes, count(removed_at) AS removed FROM d GROUP BY 1
),
top AS (
    SELECT *, row_number() OVER (ORDER BY hashes DESC, host) AS pos FROM per_host
)
SELECT 'top' AS row_kind, CAST(pos AS INTEGER) AS position, host, hashes, removed FROM top WHERE pos <= 10
UNION ALL
SELECT 'other', NULL, NULL, count(DISTINCT content_key), count(removed_at)
FROM d WHERE host NOT IN (SELECT host FROM top WHERE pos <= 10) OR host IS NULL
UNION ALL
SELECT 'total', NULL, NULL, count(DISTINCT content_key), count(removed_at) FROM d
