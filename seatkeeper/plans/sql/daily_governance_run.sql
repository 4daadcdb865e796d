WITH cycle AS {{revocation_cycle}}, remaining AS (
    SELECT * FROM {{licenses_after_revocation}}
)
SELECT 'revocation' AS section, user_email, parent_resource, outcome FROM cycle
UNION ALL BY NAME
SELECT * FROM (
    WITH user_licenses AS (SELECT * FROM remaining)
    SELECT 'audit' AS section, * FROM {{usage_audit}}
)
