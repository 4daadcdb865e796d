-- The attempt records of the default run, without the time of logging and the author's label.
SELECT 'run-2024-01-30' AS run_id, parent_resource, user_email, 'license_revocation' AS event,
    coalesce(replace(strftime(c.last_activity, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', ''),
        'never') AS last_activity,
    outcome = 'revoked' AS revoked, false AS dry_run,
    if(revoked, 'Successfully revoked Assist Enterprise license from ' || user_email || '.',
        'License revocation failed.') AS message,
    error_text, if(revoked, 'INFO', 'WARNING') AS severity
FROM {{revocation_cycle}} c
WHERE outcome <> 'skipped'
