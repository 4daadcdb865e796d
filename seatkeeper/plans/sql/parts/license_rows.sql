-- The licence rows with their times in UTC, their holder and their place in scan order.
SELECT
    * REPLACE (
        make_timestamp(epoch_us(create_time)) AS create_time,
        make_timestamp(epoch_us(last_login_time)) AS last_login_time),
    lower(user_principal) AS holder,
    license_assignment_state = 'ASSIGNED' AS assigned,
    assigned AND holder <> '' AND holder NOT LIKE '%.serviceaccount.example' AS is_seat,
    row_number() OVER (ORDER BY source_order, row_order) AS scan_place
FROM user_licenses
