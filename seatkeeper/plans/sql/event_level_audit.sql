SELECT q.insert_id, q.user_email, q.log_time, p.insert_id AS prompt_id,
    coalesce(p.prompt, '') AS prompt,
    abs(epoch_us(p.prompt_time) - epoch_us(q.log_time)) // 1000 AS distance_ms,
    coalesce(d.license_type, 'Assist Enterprise') AS license_type
FROM {{user_queries}} q
LEFT JOIN {{license_details}} d ON d.user_email = q.user_email
LEFT JOIN {{prompt_extract}} p
    ON p.prompt_time > q.log_time - INTERVAL 30 SECOND
    AND p.prompt_time < q.log_time + INTERVAL 30 SECOND
QUALIFY row_number() OVER (
    PARTITION BY q.insert_id ORDER BY distance_ms, p.prompt_time, p.prompt, p.insert_id) = 1
