-- The audit of every row of `windows`, which the enclosing query defines.
WITH latest AS (
    SELECT w.window_start, w.window_end, q.caller, q.user_email, max(q.log_time) AS last_time
    FROM windows w
    JOIN {{user_queries}} q ON q.log_time BETWEEN w.window_start AND w.window_end
    GROUP BY ALL
), matched AS (
    SELECT a.*, p.prompt
    FROM latest a
    LEFT JOIN {{prompt_extract}} p
        ON p.prompt_time > a.last_time - INTERVAL 30 SECOND
        AND p.prompt_time < a.last_time + INTERVAL 30 SECOND
        AND p.prompt_time BETWEEN a.window_start AND a.window_end
    QUALIFY row_number() OVER (
        PARTITION BY a.window_end, a.caller
        ORDER BY abs(epoch_us(p.prompt_time) - epoch_us(a.last_time)) // 1000,
            p.prompt_time, p.prompt) = 1
)
SELECT window_start, window_end, user_email,
    coalesce(d.assigned_date, 'N/A') AS license_assigned_date,
    coalesce(d.license_type, 'Assist Enterprise') AS license_type,
    strftime(last_time, '%m-%d-%Y') AS last_used_date,
    coalesce(prompt, '') AS prompt,
    last_time
FROM matched
LEFT JOIN {{license_details}} d USING (user_email)
