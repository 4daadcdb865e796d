WITH last_updates AS (
    SELECT * FROM {{valid_updates}}
    QUALIFY row_number() OVER (
        PARTITION BY parent_resource, holder ORDER BY update_time DESC, update_id DESC) = 1
)
SELECT parent_resource, holder AS user_email,
    coalesce(u.license_assignment_state, l.license_assignment_state) AS license_assignment_state,
    if(u.update_id IS NULL, l.license_config, u.license_config) AS license_config,
    l.create_time, l.last_login_time, u.update_id AS last_update_id
FROM {{last_rows}} l
FULL JOIN last_updates u USING (parent_resource, holder)
WHERE u.deletes IS NOT TRUE
