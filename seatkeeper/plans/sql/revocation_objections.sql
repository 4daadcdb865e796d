WITH evidence AS (
    SELECT c.parent_resource, c.user_email, c.last_activity AS last_login_time, a.alias_query_time,
        (SELECT max(log_time) FROM {{user_queries}} q
            WHERE q.user_email = c.user_email AND log_time
                BETWEEN TIMESTAMP '2023-12-16 21:00:00' AND TIMESTAMP '2024-01-30 21:00:00'
        ) AS query_time,
        (SELECT max(create_time) FROM {{license_rows}} l
            WHERE assigned AND l.parent_resource = c.parent_resource AND holder = c.user_email
                AND create_time >= TIMESTAMP '2023-12-16 21:00:00'
        ) AS assigned_at
    FROM {{revocation_cycle}} c
    LEFT JOIN {{alias_protected_seats}} a USING (parent_resource, user_email)
    WHERE outcome <> 'skipped'
)
SELECT parent_resource, user_email, last_login_time,
    CASE WHEN query_time IS NOT NULL THEN 'queried'
        WHEN alias_query_time IS NOT NULL THEN 'renamed'
        WHEN assigned_at IS NOT NULL THEN 'newly_assigned' END AS objection,
    coalesce(query_time, alias_query_time, assigned_at) AS evidence_time
FROM evidence
