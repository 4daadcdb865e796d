-- The columns of seat_demand_forecast that are not learned.
WITH days AS (
    SELECT engine_id, usage_day AS forecast_day, claimed FROM {{engine_days}}
    WHERE claimed IS NOT NULL
), grid AS (
    SELECT engine_id, DATE '2024-01-16' + unnest(range(1, 15))::INT AS forecast_day, last_known
    FROM (
        SELECT engine_id, arg_max(claimed, forecast_day) AS last_known
        FROM days
        WHERE forecast_day <= DATE '2024-01-16'
        GROUP BY engine_id
        HAVING count(*) >= 28
    )
)
SELECT engine_id, forecast_day, last_known, claimed AS actual
FROM grid
LEFT JOIN days USING (engine_id, forecast_day)
