SELECT insert_id, CASE WHEN verdict <> 'loaded' THEN line_id END AS line_id, verdict, log_time,
    log_name
FROM {{ingest_log_export}}
WHERE verdict <> 'repeat'
