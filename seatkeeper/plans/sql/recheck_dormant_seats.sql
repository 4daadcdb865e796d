SELECT c.parent_resource, c.user_email,
    max(f.last_login_time) FILTER (f.license_assignment_state = 'ASSIGNED') AS fresh_login,
    CASE WHEN c.parent_resource NOT IN {{fully_listed}} THEN 'unverified'
        WHEN count(f.page_id) = 0 THEN 'gone'
        WHEN count(*) FILTER (f.license_assignment_state = 'ASSIGNED') = 0 THEN 'unassigned'
        WHEN fresh_login >= TIMESTAMP '2023-12-16 21:00:00' THEN 'active_again'
        ELSE 'revoke' END AS decision
FROM (SELECT DISTINCT parent_resource, lower(user_email) AS user_email FROM {{dormant_seats}}) c
LEFT JOIN {{ingest_license_listing}} f
    ON f.parent_resource = c.parent_resource AND lower(f.user_principal) = c.user_email
GROUP BY c.parent_resource, c.user_email
