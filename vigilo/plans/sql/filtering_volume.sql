-- Monthly (UTC) recognition volume per region and over both regions.
WITH t AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, lower(trim(region)) AS region, query_count,
           coalesce(len(list_filter(match_types, lambda x: lower(trim(x)) = 'tv')), 0) AS tv,
           coalesce(len(list_filter(match_types, lambda x: lower(trim(x)) = 'film')), 0) AS film
    FROM tasks
)
SELECT month, region, count(*) AS tasks, sum(query_count) AS queries, sum(tv) AS tv_matches, sum(film) AS film_matches
FROM t GROUP BY 1, 2
UNION ALL
SELECT month, 'all', count(*), sum(query_count), sum(tv), sum(film) FROM t GROUP BY 1
