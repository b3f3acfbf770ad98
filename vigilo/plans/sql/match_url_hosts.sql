-- Host (port and case kept) and display domain of each current match's URL.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
h AS (
    SELECT match_id, split_part(CASE WHEN position('://' IN url) > 0 THEN substr(url, position('://' IN url) + 3) ELSE url END,
                                '/', 1) AS host
    FROM cur
)
SELECT match_id, host,
       CASE WHEN len(string_split(split_part(host, ':', 1), '.')) >= 3
            THEN string_split(split_part(host, ':', 1), '.')[2] || '.' || string_split(split_part(host, ':', 1), '.')[3]
            ELSE split_part(host, ':', 1) END AS display_domain
FROM h
