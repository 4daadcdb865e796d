WITH flagged AS (
    SELECT user_email, log_time, engine_id, log_time - INTERVAL 30 MINUTE
        > lag(log_time) OVER (PARTITION BY user_email ORDER BY log_time) AS after_gap
    FROM {{user_queries}}
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_email ORDER BY log_time) AS gaps
    FROM flagged
)
SELECT user_email, min(log_time) AS session_start, max(log_time) AS session_end,
    count(*) AS query_count, count(DISTINCT engine_id) AS engine_count
FROM numbered
GROUP BY user_email, gaps
