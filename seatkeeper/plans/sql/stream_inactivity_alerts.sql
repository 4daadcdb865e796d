SELECT user_email, pause_start AS last_query_time, pause_start + INTERVAL 45 DAY AS due_time,
    return_time
FROM {{pauses}}
WHERE pause_end > due_time
