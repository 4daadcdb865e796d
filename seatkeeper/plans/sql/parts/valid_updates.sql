SELECT DISTINCT
    update_id, make_timestamp(epoch_us(update_time)) AS update_time, parent_resource,
    lower(user_principal) AS holder, license_assignment_state, license_config,
    license_assignment_state = 'UNASSIGNED' AND coalesce(delete_unassigned, false) AS deletes
FROM license_updates
WHERE user_principal <> '' AND license_assignment_state <> ''
