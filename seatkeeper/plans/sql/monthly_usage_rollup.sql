SELECT
    CASE grouping(usage_month, engine_id, data_source)
        WHEN 0 THEN 'source' WHEN 1 THEN 'engine' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
    usage_month, engine_id, data_source, sum(daily_active_user_count) AS user_days,
    sum(search_count) AS search_count, sum(answer_count) AS answer_count,
    count(DISTINCT usage_day) AS days_reported
FROM (SELECT *, date_trunc('month', usage_day)::DATE AS usage_month FROM {{usage_rows}})
WHERE usage_day IS NOT NULL
GROUP BY ROLLUP (usage_month, engine_id, data_source)
HAVING count(*) > 0
