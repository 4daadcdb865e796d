SELECT engine_id, date_trunc('hour', log_time) AS hour_start, count(*) AS query_count,
    count(DISTINCT user_email) AS user_count, count(*) FILTER (severity = 'ERROR') AS error_count
FROM {{user_queries}}
GROUP BY ALL
