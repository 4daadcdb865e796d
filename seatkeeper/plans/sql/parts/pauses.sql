-- From each of a user's query instants up to as-of to the next, or to as-of.
SELECT user_email, log_time AS pause_start,
    lead(log_time) OVER (PARTITION BY user_email ORDER BY log_time) AS return_time,
    coalesce(return_time, TIMESTAMP '2024-01-30 21:00:00') AS pause_end
FROM (SELECT DISTINCT user_email, log_time FROM {{user_queries}})
WHERE log_time <= TIMESTAMP '2024-01-30 21:00:00'
