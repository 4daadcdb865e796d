-- What approx_active_users estimates.
SELECT engine_id, date_trunc('month', log_time)::DATE AS activity_month, count(*) AS query_count,
    count(DISTINCT user_email) AS users
FROM {{user_queries}}
WHERE engine_id IS NOT NULL
GROUP BY CUBE (engine_id, activity_month)
