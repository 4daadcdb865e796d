WITH listed AS (
    SELECT parent_resource, count(*) AS all_rows, count(*) FILTER (assigned) AS assigned,
        count(DISTINCT holder) AS holders
    FROM {{license_rows}}
    GROUP BY parent_resource
)
SELECT parent_resource,
    CASE WHEN s.parent_resource IS NULL THEN 'unconfigured'
        WHEN coalesce(list_error, '') = '' THEN 'ok'
        WHEN all_rows > 0 THEN 'incomplete'
        ELSE 'failed' END AS status,
    coalesce(all_rows, 0) AS listed_rows, coalesce(assigned, 0) AS assigned_rows,
    coalesce(holders, 0) AS holder_count, {{listing_errors}} AS source_errors,
    {{listing_errors}} IS NOT NULL
        AND NOT EXISTS (SELECT * FROM listed WHERE assigned > 0) AS roster_failed
FROM listed
FULL JOIN subscriptions s USING (parent_resource)
