SELECT usage_day, engine_id, data_source,
    sum(daily_active_user_count) AS daily_active_users,
    sum(search_count) AS search_count, sum(answer_count) AS answer_count,
    max(seats_purchased) AS seats_purchased, max(seats_claimed) AS seats_claimed
FROM {{usage_rows}}
WHERE usage_day IS NOT NULL
GROUP BY ALL
