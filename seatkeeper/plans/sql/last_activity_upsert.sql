SELECT user_email, min(log_time) AS first_query_time, max(log_time) AS last_query_time,
    last(method_name ORDER BY log_time, method_name) AS last_method, count(*) AS query_count
FROM {{user_queries}}
GROUP BY user_email
