-- Per holder: whether any row is assigned, and the state of the last row.
SELECT holder, bool_or(assigned) AS licensed, arg_max(license_assignment_state, scan_place) AS state
FROM {{license_rows}}
GROUP BY holder
