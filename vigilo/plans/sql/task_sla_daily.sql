-- Per company for tasks created on 2024-06-30 (UTC), as of 2024-07-01 00:00.
WITH t AS (
    SELECT *, lower(trim(status)) AS st, coalesce(len(match_types), 0) > 0 AS has_matches,
           (epoch_us(finished_at) - epoch_us(created_at)) / 1000000.0 AS dur
    FROM tasks WHERE created_at >= TIMESTAMP '2024-06-30 00:00:00' AND created_at < TIMESTAMP '2024-07-01 00:00:00'
)
SELECT company_id, count(*) AS submitted, count(*) FILTER (WHERE st = 'finished') AS finished,
       count(*) FILTER (WHERE st = 'failed') AS failed, count(*) FILTER (WHERE st IN ('pending', 'running')) AS pending,
       count(*) FILTER (WHERE st = 'finished' AND has_matches) AS matched,
       count(*) FILTER (WHERE (st = 'finished' AND NOT has_matches) OR st = 'no_result') AS no_result,
       avg(dur) AS mean_duration, avg(dur) FILTER (WHERE query_count = 1) AS mean_response,
       count(*) FILTER (WHERE finished_at IS NULL AND created_at < TIMESTAMP '2024-06-30 21:00:00') AS open_3h,
       count(*) FILTER (WHERE finished_at - created_at > INTERVAL 3 HOUR) AS slow_3h
FROM t GROUP BY 1
