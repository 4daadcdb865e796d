WITH windows AS (
    SELECT TIMESTAMP '2024-01-29 21:00:00' AS window_start,
        TIMESTAMP '2024-01-30 21:00:00' AS window_end
)
SELECT * EXCLUDE (window_start, window_end, last_time) FROM {{window_audits}}
