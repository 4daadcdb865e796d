-- Every request with the licence row that decides its person's status.
SELECT r.*, coalesce(l.assigned, false) AS has_license,
    l.license_assignment_state, l.parent_resource,
    coalesce(strftime(l.create_time, '%m-%d-%Y'), 'N/A') AS assigned_date,
    coalesce(strftime(l.last_login_time, '%m-%d-%Y'), 'N/A') AS last_used_date
FROM user_requests r
LEFT JOIN {{license_rows}} l ON l.holder = lower(r.user_email)
QUALIFY row_number() OVER (
    PARTITION BY r.request_id
    ORDER BY l.assigned DESC, CASE WHEN l.assigned THEN l.scan_place ELSE -l.scan_place END) = 1
