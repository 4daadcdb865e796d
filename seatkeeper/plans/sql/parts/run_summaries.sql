-- The summaries of a dry and a real run, without the time of logging and the author's label.
SELECT run_id, 'run_summary' AS event, 45 AS inactivity_threshold_days,
    count(outcome) AS total_inactive_users,
    count(*) FILTER (outcome = 'revoked' AND NOT dry_run) AS total_revoked,
    count(*) FILTER (outcome = 'skipped') AS total_skipped,
    count(*) FILTER (outcome = 'failed' AND NOT dry_run) AS total_failed,
    dry_run, 'INFO' AS severity
FROM (VALUES ('dry-2024-01-30', true), ('run-2024-01-30', false)) AS runs(run_id, dry_run)
LEFT JOIN {{revocation_cycle}} ON true
GROUP BY run_id, dry_run
