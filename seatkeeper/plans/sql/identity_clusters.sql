WITH RECURSIVE mentions AS (
    SELECT insert_id, name
    FROM (
        SELECT insert_id, regexp_replace(lower(unnest([principal_email, subject_name])),
            '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS name
        FROM {{service_calls}}
    )
    WHERE name <> '' AND name NOT LIKE '%.serviceaccount.example'
), links AS MATERIALIZED (
    SELECT DISTINCT a.name, b.name AS other FROM mentions a JOIN mentions b USING (insert_id)
), reach AS (
    SELECT name, other FROM links
    UNION
    SELECT reach.name, links.other FROM reach JOIN links ON links.name = reach.other
)
SELECT name AS user_email, min(other) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY name
