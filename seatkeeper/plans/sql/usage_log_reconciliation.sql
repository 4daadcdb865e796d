WITH counted AS (
    SELECT engine_id, log_time::DATE AS usage_day, count(*) AS calls
    FROM {{query_calls}}
    WHERE engine_id IS NOT NULL
    GROUP BY ALL
)
SELECT usage_day, engine_id, queries AS metered, coalesce(calls, 0) AS logged,
    CASE WHEN metered IS NULL THEN 'log_only'
        WHEN metered = logged THEN 'match'
        WHEN logged = 0 THEN 'meter_only'
        WHEN metered > logged THEN 'meter_high'
        ELSE 'meter_low' END AS verdict
FROM {{engine_days}}
FULL JOIN counted USING (engine_id, usage_day)
