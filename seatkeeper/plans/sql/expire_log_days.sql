SELECT principal AS user_email,
    count(*) FILTER (NOT expired) AS kept_entries, count(*) FILTER (expired) AS expired_entries,
    max(log_time) AS last_time,
    last(method_name ORDER BY log_time NULLS FIRST, method_name NULLS FIRST) AS last_method
FROM (
    SELECT *, CASE WHEN service_name = 'assist.api.example' THEN principal_email END AS principal,
        coalesce(log_time, receive_time) < TIMESTAMP '2023-11-01' AS expired
    FROM {{entries}}
)
GROUP BY principal
