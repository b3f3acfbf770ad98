-- Views gained per match and calendar month (UTC) against the greatest reading of earlier months.
WITH r AS (
    SELECT match_id, CAST(date_trunc('month', observed_at) AS DATE) AS month, max(view_count) AS mx
    FROM view_history WHERE view_count IS NOT NULL GROUP BY 1, 2
),
b AS (
    SELECT r.*, coalesce((SELECT max(r2.mx) FROM r r2 WHERE r2.match_id = r.match_id AND r2.month < r.month), 0) AS base FROM r
)
SELECT match_id, month, mx AS max_in_month, base AS baseline, greatest(mx - base, 0) AS gained FROM b
