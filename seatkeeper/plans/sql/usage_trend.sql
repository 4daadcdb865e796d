WITH days AS {{engine_days}}
SELECT d.engine_id, d.usage_day, d.queries,
    sum(h.queries) FILTER (d.usage_day - h.usage_day < 7) AS queries_7d,
    coalesce(sum(h.queries) FILTER (d.usage_day - h.usage_day >= 7), 0) AS previous_7d,
    queries_7d / nullif(previous_7d, 0) AS growth
FROM days d
JOIN days h ON h.engine_id = d.engine_id AND d.usage_day - h.usage_day BETWEEN 0 AND 13
GROUP BY d.engine_id, d.usage_day, d.queries
