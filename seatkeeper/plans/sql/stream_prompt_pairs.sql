SELECT query_id, prompt_id, user_email, distance_ms FROM {{engine_pairs}}
