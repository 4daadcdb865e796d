SELECT parent_resource, user_email,
    CASE WHEN c.outcome = 'skipped' THEN 'skipped' ELSE 'dry_run' END AS outcome,
    false AS revoked,
    CASE WHEN c.outcome <> 'skipped' THEN '[DRY RUN] Would unassign license from '
        || user_email || ' in ' || parent_resource || '.' END AS message,
    CASE WHEN c.outcome <> 'skipped' THEN 'NOTICE' END AS severity
FROM {{revocation_cycle}} c
