SELECT parent_resource, holder AS user_email, login AS last_login_time,
    max(q.log_time) AS last_query_time,
    CASE WHEN login >= TIMESTAMP '2023-12-16 21:00:00'
        THEN if(last_query_time >= TIMESTAMP '2023-12-16 21:00:00', 'active', 'login_only')
        ELSE if(last_query_time >= TIMESTAMP '2023-12-16 21:00:00', 'queries_only', 'dormant')
    END AS verdict
FROM {{seats}}
LEFT JOIN {{user_queries}} q
    ON q.user_email = holder AND q.log_time <= TIMESTAMP '2024-01-30 21:00:00'
GROUP BY parent_resource, holder, login
