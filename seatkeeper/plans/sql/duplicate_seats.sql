SELECT holder AS user_email, count(*) AS seat_count,
    max(parent_resource) FILTER (place = 1) AS keep_resource,
    list(parent_resource ORDER BY parent_resource) FILTER (place > 1) AS spare_resources,
    arg_min(parent_resource, scan_place) AS first_resource,
    first_resource = keep_resource AS removes_kept_seat
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY holder ORDER BY login DESC NULLS LAST, parent_resource) AS place
    FROM {{seats}}
)
GROUP BY holder
HAVING count(*) > 1
