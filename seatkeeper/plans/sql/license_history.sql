WITH steps AS (
    SELECT parent_resource, holder, license_assignment_state AS state, license_config AS config,
        NULL AS update_time, NULL AS update_id
    FROM {{last_rows}}
    UNION ALL
    SELECT parent_resource, holder, if(deletes, 'DELETED', license_assignment_state),
        if(deletes, NULL, license_config), update_time, update_id
    FROM {{valid_updates}}
), changes AS (
    SELECT * FROM steps
    WINDOW record AS (
        PARTITION BY parent_resource, holder ORDER BY update_time NULLS FIRST, update_id)
    QUALIFY state IS DISTINCT FROM lag(state) OVER record
        OR config IS DISTINCT FROM lag(config) OVER record
)
SELECT parent_resource, holder AS user_email, (row_number() OVER record)::INT AS version_no,
    state AS license_assignment_state, config AS license_config,
    update_time AS valid_from, lead(update_time) OVER record AS valid_to
FROM changes
WINDOW record AS (PARTITION BY parent_resource, holder ORDER BY update_time NULLS FIRST, update_id)
