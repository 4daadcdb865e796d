SELECT request_id, user_email, has_license,
    coalesce(license_assignment_state, 'NOT_FOUND') AS state,
    assigned_date, last_used_date, parent_resource
FROM {{request_statuses}}
WHERE request_kind = 'status'
