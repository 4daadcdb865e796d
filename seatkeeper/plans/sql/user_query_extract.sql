SELECT insert_id, log_time, user_email,
    if(principal_email IS NULL, 'subject', 'email') AS identity_source, method_name, engine_id
FROM {{user_queries}}
