SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(log_time)) AS log_time),
    event = 'license_revocation' AS is_attempt,
    revoked IS NOT TRUE AND coalesce(error_text, '') <> '' AS failed
FROM trail_entries
