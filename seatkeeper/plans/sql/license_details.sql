SELECT holder AS user_email, coalesce(strftime(create_time, '%m-%d-%Y'), 'N/A') AS assigned_date,
    coalesce(license_type, 'Assist Enterprise') AS license_type, parent_resource
FROM {{license_rows}}
LEFT JOIN {{license_product_names}} USING (license_config)
QUALIFY scan_place = max(scan_place) OVER (PARTITION BY holder)
