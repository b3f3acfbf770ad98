-- One daily estimate per match: the older estimator before 2024-01-01, the newer one from it.
WITH docs AS (
    SELECT DISTINCT ON (doc_id) match_id, day, lower(trim(kind)) AS kind,
           coalesce(list_sum(list_transform(values, lambda x: CAST(x AS DECIMAL(38, 8)))), 0) AS v
    FROM estimate_docs
)
SELECT match_id, day, kind AS estimator, CAST(sum(v) AS DECIMAL(28, 8)) AS estimate
FROM docs
WHERE (kind = 'estimate_v1' AND day < DATE '2024-01-01') OR (kind = 'estimate' AND day >= DATE '2024-01-01')
GROUP BY 1, 2, 3
