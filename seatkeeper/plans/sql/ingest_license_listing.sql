SELECT page_id, item_no::INT AS item_no, parent_resource, source_order,
    row_number() OVER (PARTITION BY parent_resource ORDER BY page_id, item_no) AS record_no,
    item.user_principal AS user_principal,
    item.license_assignment_state AS license_assignment_state,
    make_timestamp(epoch_us(item.create_time)) AS create_time,
    make_timestamp(epoch_us(item.last_login_time)) AS last_login_time,
    item.license_config AS license_config
FROM (
    SELECT page_id, parent_resource, unnest(licenses) AS item,
        generate_subscripts(licenses, 1) AS item_no
    FROM license_pages
)
LEFT JOIN subscriptions USING (parent_resource)
WHERE item.user_principal IS NOT NULL AND item.license_assignment_state IS NOT NULL
