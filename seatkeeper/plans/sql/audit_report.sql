WITH windows AS (
    SELECT TIMESTAMP '2024-01-23 21:00:00' AS window_start,
        TIMESTAMP '2024-01-30 21:00:00' AS window_end
), lines AS (
    SELECT row_number() OVER (ORDER BY last_time DESC, user_email) AS line_no, user_email,
        coalesce(nullif(license_assigned_date, 'N/A'), '—') AS license_assigned_date,
        license_type, last_used_date, coalesce(nullif(prompt, ''), '—') AS prompt
    FROM {{window_audits}}
)
SELECT *, '01-23-2024 21:00:00 UTC' AS window_start, '01-30-2024 21:00:00 UTC' AS window_end,
    (SELECT count(*) FROM lines) AS active_users
FROM (
    SELECT * FROM lines
    UNION ALL
    SELECT 0, NULL, NULL, NULL, NULL, NULL WHERE NOT EXISTS (SELECT * FROM lines)
)
