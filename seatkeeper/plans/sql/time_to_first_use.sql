SELECT row_order, holder AS user_email, min(q.log_time) AS first_query_time,
    (epoch_us(first_query_time) - epoch_us(create_time)) // 1000000 AS wait_seconds,
    count(*) FILTER (q.log_time < create_time + INTERVAL 168 HOUR) AS first_week_queries,
    coalesce(epoch_us(create_time) < (SELECT epoch_us(min(log_time)) FROM log_entries), false)
        AS predates_log
FROM {{license_rows}}
LEFT JOIN {{user_queries}} q ON q.user_email = holder AND q.log_time >= create_time
WHERE is_seat AND create_time IS NOT NULL
GROUP BY row_order, holder, create_time
