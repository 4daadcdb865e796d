WITH visits AS (
    SELECT DISTINCT user_email, log_time::DATE AS day,
        min(log_time::DATE) OVER (PARTITION BY user_email) AS first_day
    FROM {{user_queries}}
)
SELECT activity_day,
    count(DISTINCT user_email) FILTER (day = activity_day) AS active_1d,
    count(DISTINCT user_email) FILTER (day > activity_day - 7) AS active_7d,
    count(DISTINCT user_email) FILTER (day > activity_day - 30) AS active_30d,
    count(DISTINCT user_email) AS active_45d,
    count(DISTINCT user_email) FILTER (first_day = activity_day) AS new_users
FROM (SELECT DISTINCT day AS activity_day FROM visits)
JOIN visits ON day BETWEEN activity_day - 44 AND activity_day
GROUP BY activity_day
