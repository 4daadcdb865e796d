WITH listed AS (
    SELECT *, lower(user_principal) AS holder
    FROM {{ingest_license_listing}}
    QUALIFY record_no = max(record_no) OVER (PARTITION BY parent_resource, holder)
)
SELECT parent_resource, holder AS user_email,
    CASE WHEN o.row_order IS NULL THEN 'added'
        WHEN n.page_id IS NULL THEN 'removed'
        WHEN o.license_assignment_state <> n.license_assignment_state THEN 'state'
        WHEN o.license_config IS DISTINCT FROM n.license_config THEN 'config'
        WHEN o.last_login_time IS DISTINCT FROM n.last_login_time THEN 'login' END AS change_kind,
    o.license_assignment_state AS old_state, n.license_assignment_state AS new_state,
    o.license_config AS old_config, n.license_config AS new_config
FROM {{last_rows}} o
FULL JOIN listed n USING (parent_resource, holder)
WHERE change_kind IS NOT NULL AND parent_resource IN {{fully_listed}}
