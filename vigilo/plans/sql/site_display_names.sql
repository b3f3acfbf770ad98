-- Report labels for sites: display name or name, one channel suffix removed, sentence case.
WITH b AS (
    SELECT site_id, lower(trim(channel)) AS channel,
           regexp_replace(CASE WHEN trim(display_name) <> '' THEN trim(display_name) ELSE trim(name) END,
                          ' (ugc|cyberlocker|hybrid|p2p|linking|search)$', '', 'i') AS base
    FROM sites
)
SELECT site_id, upper(substr(base, 1, 1)) || lower(substr(base, 2)) AS label, channel FROM b
