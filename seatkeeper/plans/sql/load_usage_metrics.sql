SELECT usage_day,
    CASE WHEN usage_date IS NULL THEN 'no_date'
        WHEN usage_day IS NULL THEN 'bad_date'
        WHEN list_bool_or([value < 0 OR NOT isfinite(value) FOR value IN [daily_active_user_count,
            search_count, answer_count, seats_purchased, seats_claimed]]) THEN 'bad_measure'
        ELSE 'loaded' END AS verdict,
    count(*) AS row_count, sum(search_count) AS search_count, sum(answer_count) AS answer_count
FROM {{usage_rows}}
GROUP BY 1, 2
