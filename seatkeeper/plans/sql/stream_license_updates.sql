SELECT * EXCLUDE (create_time, last_login_time) FROM {{apply_license_updates}}
