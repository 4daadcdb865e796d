SELECT utc_time::DATE AS log_date, log_name, count(*) AS row_count,
    count(*) FILTER (proto_payload.audit_log.service_name = 'assist.api.example') AS service_rows,
    count(json_payload) AS payload_rows, min(utc_time) AS first_time, max(utc_time) AS last_time
FROM (SELECT *, make_timestamp(epoch_us(log_time)) AS utc_time FROM log_entries)
GROUP BY ALL
