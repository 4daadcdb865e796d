WITH full_days AS (
    SELECT *, usage_day - 1 IS DISTINCT FROM
        lag(usage_day) OVER (PARTITION BY engine_id ORDER BY usage_day) AS opens
    FROM {{engine_days}}
    WHERE purchased > 0 AND claimed >= purchased
), spells AS (
    SELECT *, max(usage_day) FILTER (opens) OVER (
        PARTITION BY engine_id ORDER BY usage_day) AS first_day
    FROM full_days
)
SELECT engine_id, first_day, max(usage_day) AS last_day, count(*) AS day_count,
    max(claimed - purchased) AS peak_excess
FROM spells
GROUP BY ALL
