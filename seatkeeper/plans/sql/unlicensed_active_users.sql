SELECT user_email, coalesce(state, 'NOT_FOUND') AS state, count(*) AS query_count,
    count(DISTINCT log_time::DATE) AS active_days, max(log_time) AS last_query_time
FROM {{user_queries}}
LEFT JOIN {{holder_states}} ON holder = user_email
WHERE log_time BETWEEN TIMESTAMP '2023-12-16 21:00:00' AND TIMESTAMP '2024-01-30 21:00:00'
    AND licensed IS NOT TRUE
GROUP BY ALL
