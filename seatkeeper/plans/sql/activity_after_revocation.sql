WITH revocations AS (
    SELECT insert_id, log_time AS revoked_at, regexp_replace(lower(user_email),
        '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS user_email
    FROM {{trail_records}}
    WHERE is_attempt AND revoked AND user_email IS NOT NULL
)
SELECT r.insert_id, r.user_email, revoked_at,
    max(log_time) FILTER (log_time <= revoked_at) AS last_query_before,
    min(log_time) FILTER (log_time > revoked_at) AS first_query_after,
    coalesce(last_query_before >= revoked_at - INTERVAL 45 DAY, false) AS was_active,
    r.user_email IN (SELECT holder FROM {{seats}}) AS holds_seat
FROM revocations r
LEFT JOIN {{user_queries}} q ON q.user_email = r.user_email
GROUP BY r.insert_id, r.user_email, revoked_at
