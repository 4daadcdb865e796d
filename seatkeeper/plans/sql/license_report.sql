SELECT
    row_number() OVER (
        ORDER BY last_login_time DESC NULLS LAST, user_principal, scan_place) AS line_no,
    user_principal AS user_email,
    coalesce(strftime(create_time, '%m-%d-%Y'), '—') AS assigned_date,
    coalesce(strftime(last_login_time, '%m-%d-%Y'), '—') AS last_used_date,
    count(*) OVER () AS total_licensed
FROM {{license_rows}}
WHERE assigned
