WITH clusters AS {{identity_clusters}}, recent AS (
    SELECT user_email, log_time
    FROM {{user_queries}}
    WHERE log_time BETWEEN TIMESTAMP '2023-12-16 21:00:00' AND TIMESTAMP '2024-01-30 21:00:00'
)
SELECT parent_resource, holder AS user_email, recent.user_email AS active_alias,
    recent.log_time AS alias_query_time
FROM {{seats}}
JOIN clusters own ON own.user_email = holder
JOIN clusters other USING (cluster_id)
JOIN recent ON recent.user_email = other.user_email
WHERE coalesce(login < TIMESTAMP '2023-12-16 21:00:00', true)
    AND holder NOT IN (SELECT user_email FROM recent)
QUALIFY row_number() OVER (
    PARTITION BY parent_resource, holder ORDER BY recent.log_time DESC, recent.user_email) = 1
