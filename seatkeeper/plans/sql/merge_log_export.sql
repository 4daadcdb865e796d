SELECT log_time::DATE AS log_date, count(*) FILTER (NOT added) AS entries_before,
    count(*) FILTER (added) AS entries_added, count(*) AS entries_after,
    max(receive_time) AS last_receive_time
FROM (
    SELECT log_time, receive_time, false AS added FROM {{entries}}
    UNION ALL
    SELECT log_time, receive_time, true FROM {{ingest_log_export}}
    WHERE verdict = 'loaded' AND insert_id NOT IN (SELECT insert_id FROM log_entries)
)
GROUP BY ALL
