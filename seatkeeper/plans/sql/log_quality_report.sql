SELECT receive_time::DATE AS receive_day, log_name, sum(deliveries)::BIGINT AS row_count,
    count(*) AS entry_count,
    count(*) FILTER (log_time IS NULL) AS untimed,
    count(*) FILTER (receive_time > log_time::DATE
        + to_hours(if(log_time::TIME <= TIME '21:00:00', 21, 45))) AS missed_audit,
    count(*) FILTER (service_name = 'assist.api.example'
        AND coalesce(user_email, '') = '') AS anonymous_calls,
    count(*) FILTER (service_name = 'assist.api.example'
        AND user_email LIKE '%.serviceaccount.example') AS machine_calls,
    count(*) FILTER (log_name = 'projects/hq/logs/assist.api.example%2Fuser_activity'
        AND prompt IS NULL) AS unusable_prompts
FROM {{entries}}
JOIN (SELECT insert_id, count(*) AS deliveries FROM log_entries GROUP BY ALL) USING (insert_id)
LEFT JOIN {{prompt_extract}} USING (insert_id)
GROUP BY ALL
