-- The last licence row of each subscription and holder.
SELECT * FROM {{license_rows}}
QUALIFY scan_place = max(scan_place) OVER (PARTITION BY parent_resource, holder)
