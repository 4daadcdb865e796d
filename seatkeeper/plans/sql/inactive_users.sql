SELECT principal_email AS user_email,
    coalesce(strftime(max(log_time), '%Y-%m-%d'), 'never') AS last_activity,
    DATE '2023-12-16' AS threshold_date
FROM {{service_calls}}
WHERE principal_email <> '' AND principal_email NOT LIKE '%.serviceaccount.example'
GROUP BY principal_email
HAVING max(log_time) IS NULL OR max(log_time)::DATE < DATE '2023-12-16'
