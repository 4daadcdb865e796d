-- Each user query with every prompt of its engine in reach, or with nulls.
SELECT q.insert_id AS query_id, q.user_email, q.engine_id, p.insert_id AS prompt_id, p.prompt_time,
    p.prompt, abs(epoch_us(p.prompt_time) - epoch_us(q.log_time)) // 1000 AS distance_ms
FROM {{user_queries}} q
LEFT JOIN {{prompt_extract}} p
    ON p.engine_id = q.engine_id
    AND p.prompt_time > q.log_time - INTERVAL 30 SECOND
    AND p.prompt_time < q.log_time + INTERVAL 30 SECOND
