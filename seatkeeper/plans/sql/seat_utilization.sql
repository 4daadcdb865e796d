SELECT
    ['both', 'subscription', 'product', 'total'][grouping(parent_resource, product) + 1] AS grain,
    parent_resource, product AS license_type, count(*) AS license_rows,
    count(DISTINCT holder) AS holder_count,
    count(*) FILTER (last_login_time IS NULL) AS never_used,
    count(*) FILTER (last_login_time < TIMESTAMP '2023-12-16 21:00:00') AS dormant,
    count(*) FILTER (last_login_time >= TIMESTAMP '2023-12-16 21:00:00') AS in_use,
    in_use / count(*) AS used_share
FROM (
    SELECT *, coalesce(license_type, 'Assist Enterprise') AS product
    FROM {{license_rows}}
    LEFT JOIN {{license_product_names}} USING (license_config)
    WHERE assigned
)
GROUP BY CUBE (parent_resource, product)
HAVING count(*) > 0
