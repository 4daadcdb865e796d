SELECT * REPLACE (if(error_text IS NULL, state, 'ERROR') AS state)
FROM (
    SELECT *, CASE WHEN parent_resource IS NULL THEN {{listing_errors}} END AS error_text
    FROM {{license_status}}
)
