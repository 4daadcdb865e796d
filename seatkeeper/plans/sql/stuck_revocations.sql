WITH streaks AS (
    SELECT lower(user_email) AS person, log_time, insert_id, error_text
    FROM {{trail_records}}
    WHERE is_attempt AND user_email IS NOT NULL AND dry_run IS NOT TRUE
    QUALIFY bool_and(failed) OVER (PARTITION BY person ORDER BY log_time DESC, insert_id DESC)
)
SELECT person AS user_email, count(*) AS failure_count, min(log_time) AS first_failure_time,
    max(log_time) AS last_failure_time,
    last(error_text ORDER BY log_time, insert_id) AS last_error,
    (SELECT count(*) FROM {{seats}} WHERE holder = person) AS seats_held
FROM streaks
GROUP BY person
