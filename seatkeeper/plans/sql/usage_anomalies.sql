WITH days AS {{engine_days}}, histories AS (
    SELECT d.engine_id, d.usage_day, d.queries, h.queries AS earlier,
        median(h.queries) OVER (PARTITION BY d.engine_id, d.usage_day) AS baseline
    FROM days d
    JOIN days h ON h.engine_id = d.engine_id
        AND d.usage_day - h.usage_day IN (7, 14, 21, 28, 35, 42, 49, 56)
)
SELECT engine_id, usage_day, queries, baseline, median(abs(earlier - baseline)) AS spread,
    if(queries > baseline, 'spike', 'drop') AS direction
FROM histories
GROUP BY engine_id, usage_day, queries, baseline
HAVING count(*) >= 5 AND abs(queries - baseline) > 6 * greatest(spread, 1)
