WITH candidates AS (
    SELECT parent_resource, holder, max(last_login_time) AS last_activity
    FROM {{license_rows}}
    WHERE is_seat AND coalesce(last_login_time < TIMESTAMP '2023-12-16 21:00:00', true)
    GROUP BY ALL
)
SELECT parent_resource, holder AS user_email, last_activity,
    CASE WHEN login >= TIMESTAMP '2023-12-16 21:00:00' THEN 'skipped'
        WHEN update_error <> '' THEN 'failed'
        ELSE 'revoked' END AS outcome,
    CASE WHEN outcome = 'failed' THEN update_error END AS error_text
FROM candidates
JOIN {{seats}} USING (parent_resource, holder)
LEFT JOIN subscriptions USING (parent_resource)
