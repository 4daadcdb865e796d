SELECT parent_resource, holder, max(last_login_time) AS login, min(scan_place) AS scan_place
FROM {{license_rows}}
WHERE is_seat
GROUP BY ALL
