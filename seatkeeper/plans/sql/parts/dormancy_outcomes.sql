-- The columns of dormancy_risk that are not learned.
WITH last_queries AS (
    SELECT user_email, TIMESTAMP '2023-12-16 21:00:00' AS cut, max(log_time) AS by_as_of,
        max(log_time) FILTER (log_time <= TIMESTAMP '2023-12-16 21:00:00') AS by_cut
    FROM {{user_queries}}
    WHERE log_time <= TIMESTAMP '2024-01-30 21:00:00'
    GROUP BY user_email
)
SELECT user_email, (epoch_us(cut) - epoch_us(by_cut)) // 86400000000 AS idle_days,
    by_as_of = by_cut AS went_dormant
FROM last_queries
WHERE by_cut > cut - INTERVAL 45 DAY
