SELECT principal_email AS user_email, log_time AS last_time, method_name AS last_method
FROM {{service_calls}}
WHERE principal_email <> ''
QUALIFY row_number() OVER (
    PARTITION BY principal_email
    ORDER BY log_time DESC NULLS LAST, method_name DESC NULLS LAST) = 1
