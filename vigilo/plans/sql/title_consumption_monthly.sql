-- Top 5 titles by streams, June 2024, with locker and P2P downloads, consumption, Other and Total.
WITH aliases AS (SELECT lower(trim(raw)) AS k, min(canonical) AS canonical FROM title_aliases GROUP BY 1),
docs AS (
    SELECT DISTINCT ON (doc_id) doc_id, lower(trim(kind)) AS kind, lower(trim(channel)) AS channel, title, values, cms
    FROM estimate_docs WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
),
d AS (
    SELECT lower(coalesce(a.canonical, trim(d.title))) AS title,
           CASE WHEN kind = 'cms' THEN coalesce(CAST(d.cms.claim_views AS DOUBLE), 0)
                ELSE coalesce(list_sum(d.values), 0) END AS streams_value,
           coalesce(list_sum(d.values), 0) AS value, kind, channel
    FROM docs d LEFT JOIN aliases a ON a.k = lower(trim(d.title))
    WHERE kind IN ('estimate', 'estimate_v1', 'cms')
),
u AS (
    SELECT title, CASE WHEN channel IN ('ugc', 'hybrid') THEN streams_value ELSE 0 END AS streams,
           CASE WHEN channel = 'cyberlocker' AND kind <> 'cms' THEN value ELSE 0 END AS locker, 0.0 AS p2p
    FROM d
    UNION ALL
    SELECT lower(t.title), 0, 0, 0.8
    FROM peer_sightings ps LEFT JOIN titles t ON t.title_id = ps.title_id
    WHERE ps.first_notice_at >= TIMESTAMP '2024-06-01 08:00:00' AND ps.first_notice_at < TIMESTAMP '2024-07-01 08:00:00'
),
per_title AS (
    SELECT title, sum(streams) AS streams, sum(locker) AS locker, sum(p2p) AS p2p,
           sum(streams) + sum(locker) + sum(p2p) AS consumption
    FROM u GROUP BY 1
),
ranked AS (SELECT *, row_number() OVER (ORDER BY streams DESC, title ASC NULLS LAST) AS pos FROM per_title),
tot AS (SELECT coalesce(sum(streams), 0) s, coalesce(sum(locker), 0) l, coalesce(sum(p2p), 0) p, coalesce(sum(consumption), 0) c FROM per_title),
top_sum AS (SELECT coalesce(sum(streams), 0) s, coalesce(sum(locker), 0) l, coalesce(sum(p2p), 0) p, coalesce(sum(consumption), 0) c FROM ranked WHERE pos <= 5)
SELECT 'top' AS row_kind, CAST(pos AS INTEGER) AS position, title, streams, locker, p2p, consumption FROM ranked WHERE pos <= 5
UNION ALL
SELECT 'other', NULL, NULL, tot.s - top_sum.s, tot.l - top_sum.l, tot.p - top_sum.p, tot.c - top_sum.c FROM tot, top_sum
UNION ALL
SELECT 'total', NULL, NULL, s, l, p, c FROM tot
