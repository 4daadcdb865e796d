WITH orders AS (
    SELECT *, CASE WHEN license_assignment_state IS NULL THEN {{listing_errors}} END AS errors
    FROM {{request_statuses}}
    WHERE request_kind = 'revoke' AND user_email IS NOT NULL
    QUALIFY request_id = min(request_id) OVER (PARTITION BY lower(user_email))
)
SELECT request_id, user_email, o.dry_run IS TRUE AS dry_run, parent_resource,
    has_license AND o.dry_run IS NOT TRUE AND coalesce(update_error, '') = '' AS revoked,
    CASE WHEN NOT has_license THEN 'User does not have an active license (State: '
            || coalesce(license_assignment_state, if(errors IS NULL, 'NOT_FOUND', 'ERROR')) || ').'
        WHEN o.dry_run THEN '[DRY RUN] Would unassign license from '
            || user_email || ' in ' || parent_resource || '.'
        WHEN update_error <> '' THEN 'License revocation failed.'
        ELSE 'Successfully revoked Assist Enterprise license from ' || user_email || '.'
    END AS message,
    CASE WHEN NOT has_license THEN errors
        WHEN o.dry_run IS NOT TRUE THEN nullif(update_error, '') END AS error_text,
    CASE WHEN revoked THEN 'INFO' WHEN error_text <> '' THEN 'WARNING' ELSE 'NOTICE' END AS severity
FROM orders o
LEFT JOIN subscriptions USING (parent_resource)
