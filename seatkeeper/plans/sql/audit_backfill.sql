WITH ends AS (
    SELECT DISTINCT
        date_trunc('day', log_time)::TIMESTAMP + to_hours(unnest([21, 45])) AS window_end
    FROM {{user_queries}}
), windows AS (
    SELECT window_end - INTERVAL 24 HOUR AS window_start, window_end
    FROM ends
    WHERE window_end <= TIMESTAMP '2024-01-30 21:00:00'
)
SELECT * EXCLUDE (last_time) FROM {{window_audits}}
