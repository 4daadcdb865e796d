SELECT user_email, log_time::DATE AS activity_day, min(log_time) AS first_query_time,
    coalesce(state, 'NOT_FOUND') AS state
FROM {{user_queries}}
LEFT JOIN {{holder_states}} ON holder = user_email
WHERE licensed IS NOT TRUE
GROUP BY ALL
