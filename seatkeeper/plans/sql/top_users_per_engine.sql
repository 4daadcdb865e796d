SELECT engine_id,
    (row_number() OVER (
        PARTITION BY engine_id ORDER BY count(*) DESC, user_email))::INT AS user_rank,
    user_email, count(*) AS query_count, count(DISTINCT log_time::DATE) AS active_days,
    count(*) / sum(count(*)) OVER (PARTITION BY engine_id) AS engine_share
FROM {{user_queries}}
WHERE engine_id IS NOT NULL
GROUP BY engine_id, user_email
QUALIFY user_rank <= 10
