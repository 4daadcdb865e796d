SELECT * FROM {{audit_backfill}}
