SELECT parent_resource, user_principal, license_assignment_state, create_time, last_login_time,
    license_config, true AS refreshed
FROM {{ingest_license_listing}}
WHERE parent_resource IN {{fully_listed}}
UNION ALL
SELECT parent_resource, user_principal, license_assignment_state, create_time, last_login_time,
    license_config, false
FROM {{license_rows}}
WHERE parent_resource NOT IN {{fully_listed}}
