-- The columns of user_segments that are not learned.
SELECT user_email, count(*) AS query_count, count(DISTINCT log_time::DATE) AS active_days,
    (epoch_us(TIMESTAMP '2024-01-30 21:00:00') - epoch_us(max(log_time))) // 86400000000
        AS idle_days,
    count(*) FILTER (method_name LIKE '%SearchService.Search%') / count(*) AS search_share
FROM {{user_queries}}
WHERE log_time <= TIMESTAMP '2024-01-30 21:00:00'
GROUP BY user_email
