SELECT run_id, count(*) FILTER (is_attempt) AS attempts,
    count(*) FILTER (is_attempt AND revoked) AS counted_revoked,
    count(*) FILTER (is_attempt AND failed) AS counted_failed,
    count(*) FILTER (NOT is_attempt) AS summaries,
    last(total_revoked ORDER BY log_time, insert_id) FILTER (NOT is_attempt) AS claimed_revoked,
    last(total_failed ORDER BY log_time, insert_id) FILTER (NOT is_attempt) AS claimed_failed,
    CASE WHEN summaries = 0 THEN 'no_summary'
        WHEN claimed_revoked = counted_revoked AND claimed_failed = counted_failed THEN 'match'
        ELSE 'mismatch' END AS verdict
FROM {{trail_records}}
WHERE is_attempt OR event = 'run_summary'
GROUP BY run_id
