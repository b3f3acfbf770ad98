-- Views and estimates per business month (UTC-8) of 2023-2024 and hosting channel for noticed infringing matches.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
aliases AS (SELECT lower(trim(raw)) AS k, min(canonical) AS canonical FROM title_aliases GROUP BY 1),
m AS (
    SELECT c.match_id, c.view_count, lower(trim(s.channel)) AS channel,
           date_trunc('month', CAST(c.first_notice_at - INTERVAL 8 HOUR AS DATE)) AS month
    FROM cur c JOIN sites s ON s.site_id = c.site_id
    WHERE c.tenant_id = 1 AND c.classification = 2 AND lower(trim(s.channel)) IN ('ugc', 'cyberlocker', 'hybrid')
),
docs AS (
    SELECT DISTINCT ON (doc_id) * FROM estimate_docs WHERE lower(trim(kind)) IN ('estimate', 'estimate_v1')
),
est AS (
    SELECT match_id, date_trunc('month', day) AS month,
           sum(coalesce(list_sum(list_transform(values, lambda x: CAST(x AS DECIMAL(38, 8)))), 0)) AS e
    FROM docs GROUP BY 1, 2
),
spine AS (
    SELECT c.channel, CAST(mo.month AS DATE) AS month
    FROM (SELECT unnest(['ugc', 'cyberlocker', 'hybrid']) AS channel) c,
         (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS month) mo
),
v AS (SELECT channel, month, sum(coalesce(view_count, 0)) AS views FROM m GROUP BY 1, 2),
e AS (SELECT m.channel, m.month, sum(est.e) AS e FROM m JOIN est ON est.match_id = m.match_id AND est.month = m.month GROUP BY 1, 2)
SELECT s.month, s.channel, coalesce(v.views, 0) AS views, CAST(coalesce(e.e, 0) AS DECIMAL(28, 8)) AS estimate
FROM spine s LEFT JOIN v ON v.channel = s.channel AND v.month = s.month
LEFT JOIN e ON e.channel = s.channel AND e.month = s.month
