SELECT row_order, user_principal AS user_email, parent_resource,
    CASE WHEN last_login_time IS NULL THEN 'never'
        WHEN epoch_us(last_login_time) % 1000000 = 0
            THEN strftime(last_login_time, '%Y-%m-%dT%H:%M:%S+00:00')
        ELSE strftime(last_login_time, '%Y-%m-%dT%H:%M:%S.%f+00:00') END AS last_activity,
    TIMESTAMP '2023-12-16 21:00:00' AS threshold_time
FROM {{license_rows}}
WHERE is_seat AND (last_login_time IS NULL OR last_login_time < threshold_time)
