WITH waiting AS (
    SELECT row_number() OVER (ORDER BY query_count DESC, user_email) AS priority, *
    FROM {{unlicensed_active_users}}
), freed AS (
    SELECT parent_resource, user_email AS previous_holder, row_number() OVER (
        ORDER BY last_activity NULLS FIRST, parent_resource, user_email) AS priority
    FROM {{revocation_cycle}}
    ANTI JOIN (FROM {{revocation_objections}} WHERE objection IS NOT NULL) AS contested
        USING (parent_resource, user_email)
    WHERE outcome = 'revoked'
)
SELECT priority, user_email, query_count, parent_resource, previous_holder
FROM waiting
LEFT JOIN freed USING (priority)
