SELECT row_order, user_principal AS user_email, 'ASSIGNED' AS state,
    coalesce(strftime(create_time, '%m-%d-%Y'), 'N/A') AS assigned_date,
    coalesce(strftime(last_login_time, '%m-%d-%Y'), 'N/A') AS last_used_date,
    parent_resource
FROM {{license_rows}}
WHERE assigned
