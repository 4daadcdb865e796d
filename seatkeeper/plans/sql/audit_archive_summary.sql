SELECT user_email, count(DISTINCT window_end) AS report_count,
    min(window_end) AS first_report_time, max(window_end) AS last_report_time,
    count(*) FILTER (prompt <> '') AS prompt_rows, max(length(prompt))::INT AS longest_prompt
FROM {{audit_backfill}}
GROUP BY user_email
