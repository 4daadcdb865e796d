WITH members AS (
    SELECT holder, date_trunc('month', min(create_time))::DATE AS cohort_month
    FROM {{license_rows}}
    WHERE is_seat
    GROUP BY holder
), visits AS (
    SELECT DISTINCT user_email, date_trunc('month', log_time)::DATE AS visit_month
    FROM {{user_queries}}
)
SELECT cohort_month, activity_month, count(*) AS cohort_size, count(user_email) AS active_holders,
    active_holders / cohort_size AS retention
FROM members
JOIN (SELECT DISTINCT visit_month AS activity_month FROM visits) ON activity_month >= cohort_month
LEFT JOIN visits ON user_email = holder AND visit_month = activity_month
GROUP BY cohort_month, activity_month
