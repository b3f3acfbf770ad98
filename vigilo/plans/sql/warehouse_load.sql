-- Current matches with their business day (UTC-8) of creation and the distinct items of their file.
WITH exported AS (
    WITH cur AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
        ) WHERE rn = 1
    )
    SELECT CAST(created_at - INTERVAL 8 HOUR AS DATE) AS day, match_id, tenant_id, title_id, site_id, classification,
           notice_count, view_count, created_at, first_notice_at, removed_at,
           regexp_replace(url, '[\r\n]', ' ', 'g') AS url, regexp_replace(clip_title, '[\r\n]', ' ', 'g') AS clip_title
    FROM cur
),
files AS (
    SELECT match_id, nullif(file_id, 0) AS file_id FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
items AS (
    SELECT file_id, list({'item_id': item_id, 'file_bytes': file_bytes, 'url': url, 'removed_at': removed_at} ORDER BY item_id) AS items
    FROM (SELECT DISTINCT item_id, file_id, file_bytes, url, removed_at FROM file_items) GROUP BY 1
)
SELECT day, e.match_id, tenant_id, title_id, site_id, f.file_id, classification, notice_count, view_count, created_at, first_notice_at, removed_at,
       url, clip_title, coalesce(i.items, []) AS items
FROM exported e JOIN files f ON f.match_id = e.match_id LEFT JOIN items i ON i.file_id = f.file_id
