-- All-time views of noticed ugc matches per tenant at each month end of 2024, summed over the whole history.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM matches
    ) WHERE rn = 1
),
m AS (
    SELECT cur.tenant_id, cur.first_notice_at AS noticed_at, coalesce(cur.view_count, 0) AS views
    FROM cur JOIN sites USING (site_id)
    WHERE lower(trim(sites.channel)) = 'ugc' AND cur.first_notice_at < TIMESTAMP '2025-01-01'
),
months AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month)
SELECT tenant_id, month,
       coalesce(sum(views) FILTER (WHERE noticed_at < TIMESTAMP '2024-01-01'), 0)::BIGINT AS opening,
       coalesce(sum(views) FILTER (WHERE noticed_at >= month AND noticed_at < month + INTERVAL 1 MONTH), 0)::BIGINT AS views,
       coalesce(sum(views) FILTER (WHERE noticed_at < month + INTERVAL 1 MONTH), 0)::BIGINT AS all_time_views
FROM m CROSS JOIN months GROUP BY 1, 2
