SELECT r.request_id, r.user_email,
    coalesce(strftime(c.log_time, '%Y-%m-%d'), 'never') AS last_activity,
    c.method_name AS last_method,
    (DATE '2024-01-30' - c.log_time::DATE)::INT AS days_since_activity
FROM user_requests r
LEFT JOIN {{service_calls}} c ON c.principal_email = r.user_email
WHERE r.request_kind = 'last_activity'
QUALIFY row_number() OVER (
    PARTITION BY r.request_id
    ORDER BY c.log_time DESC NULLS LAST, c.method_name DESC NULLS LAST) = 1
