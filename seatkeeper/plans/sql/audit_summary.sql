SELECT '01-29-2024 21:00:00 UTC' AS window_start, '01-30-2024 21:00:00 UTC' AS window_end,
    24 AS hours_back, count(*) AS row_count
FROM {{usage_audit}}
