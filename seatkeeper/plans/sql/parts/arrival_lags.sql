-- The sorted values whose percentiles approx_arrival_lag estimates.
SELECT log_time::DATE AS log_date,
    list_sort(list(greatest(epoch_us(receive_time) - epoch_us(log_time), 0) // 1000)) AS lags_ms
FROM {{entries}}
WHERE log_time IS NOT NULL
GROUP BY ALL
