SELECT prompt_id, p.prompt_time, count(*) AS query_count, count(DISTINCT user_email) AS user_count,
    first(user_email ORDER BY distance_ms, user_email) AS closest_user
FROM {{event_level_audit}} m
JOIN {{prompt_extract}} p ON p.insert_id = m.prompt_id
GROUP BY ALL
HAVING user_count > 1
