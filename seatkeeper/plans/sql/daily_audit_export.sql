SELECT *, '2024/01/30/21-00/usage_audit.csv' AS export_path, count(*) OVER () AS row_count
FROM {{usage_audit}}
