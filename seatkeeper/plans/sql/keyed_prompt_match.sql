SELECT query_id AS insert_id, user_email, engine_id,
    count(prompt_id) OVER (PARTITION BY query_id) AS candidate_count, prompt_id, prompt, distance_ms
FROM {{engine_pairs}}
QUALIFY row_number() OVER (
    PARTITION BY query_id ORDER BY distance_ms, prompt_time, prompt, prompt_id) = 1
