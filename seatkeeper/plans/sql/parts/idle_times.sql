-- The sorted values whose percentiles approx_idle_percentiles estimates.
SELECT parent_resource, list_sort(list(
    greatest(epoch_us(TIMESTAMP '2024-01-30 21:00:00') - epoch_us(login), 0) // 1000000)) AS seconds
FROM {{seats}}
WHERE login IS NOT NULL
GROUP BY ALL
