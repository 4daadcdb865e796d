WITH holders AS (
    SELECT days, holder, count(*) AS seats, count(*) FILTER (
        login IS NULL OR login < TIMESTAMP '2024-01-30 21:00:00' - to_days(days::INT)) AS dormant
    FROM {{seats}}, range(1, 181) AS thresholds(days)
    GROUP BY ALL
)
SELECT days::INT AS threshold_days, coalesce(sum(dormant), 0)::BIGINT AS dormant_seats,
    count(*) FILTER (dormant > 0) AS holders_affected,
    count(*) FILTER (dormant = seats) AS holders_losing_all,
    sum(dormant) / sum(seats) AS dormant_share
FROM range(1, 181) AS thresholds(days)
LEFT JOIN holders USING (days)
GROUP BY days
