SELECT *, CASE WHEN regexp_full_match(usage_date, '\d{4}-\d{2}-\d{2}')
    THEN try_cast(usage_date AS DATE) END AS usage_day
FROM usage_metrics
