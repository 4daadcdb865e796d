SELECT threshold_days, count(user_email) AS pauses_caught,
    count(DISTINCT user_email) AS users_caught, count(return_time) AS pauses_returned,
    coalesce(sum((epoch_us(pause_end) - epoch_us(pause_start)) // 86400000000 - threshold_days),
        0)::BIGINT AS seat_days_saved
FROM (SELECT unnest([7, 14, 30, 45, 60, 90]) AS threshold_days)
LEFT JOIN {{pauses}} ON epoch_us(pause_end) - epoch_us(pause_start) > threshold_days * 86400000000
GROUP BY threshold_days
