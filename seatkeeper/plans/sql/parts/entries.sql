-- Each log entry once, flattened, with its times in UTC and its caller and user.
SELECT *, regexp_replace(caller, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS user_email
FROM (
    SELECT *, lower(coalesce(principal_email, subject_name)) AS caller
    FROM (
        SELECT DISTINCT
            insert_id, log_name, severity, engine_id, json_payload,
            make_timestamp(epoch_us(log_time)) AS log_time,
            make_timestamp(epoch_us(receive_time)) AS receive_time,
            proto_payload.audit_log.service_name AS service_name,
            proto_payload.audit_log.method_name AS method_name,
            proto_payload.audit_log.authentication_info.principal_email AS principal_email,
            proto_payload.audit_log.authentication_info.principal_subject AS subject,
            CASE WHEN contains(subject, '/subject/')
                THEN regexp_extract(subject, '(?s)/subject/(.*)', 1) END AS subject_name
        FROM log_entries
    )
)
