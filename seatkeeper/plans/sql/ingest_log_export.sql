WITH documents AS (
    SELECT line_id, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc
    FROM log_export_lines
), parsed AS (
    SELECT line_id, doc, doc ->> 'insert_id' AS id, [
        CASE WHEN regexp_full_match(text,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
            THEN make_timestamp(epoch_us(try_cast(text AS TIMESTAMPTZ))) END
        FOR text IN [doc ->> 'log_time', doc ->> 'receive_time']] AS times
    FROM documents
), checked AS (
    SELECT *, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN id IS NULL OR (doc ->> 'log_name') IS NULL OR (doc ->> 'receive_time') IS NULL
            THEN 'missing_field'
        WHEN times[2] IS NULL OR ((doc ->> 'log_time') IS NOT NULL AND times[1] IS NULL)
            THEN 'bad_time' END AS fault
    FROM parsed
), verdicts AS (
    SELECT line_id, coalesce(fault,
        if(line_id = min(line_id) OVER (PARTITION BY fault, id), 'loaded', 'repeat')) AS verdict
    FROM checked
)
SELECT v.line_id, v.verdict, id AS insert_id, times[1] AS log_time, times[2] AS receive_time,
    doc ->> 'log_name' AS log_name,
    doc ->> 'engine_id' AS engine_id,
    doc ->> '$.proto_payload.audit_log.service_name' AS service_name,
    doc ->> '$.proto_payload.audit_log.method_name' AS method_name,
    doc ->> '$.proto_payload.audit_log.authentication_info.principal_email' AS principal_email,
    doc ->> '$.proto_payload.audit_log.authentication_info.principal_subject' AS principal_subject,
    doc ->> 'json_payload' AS json_payload
FROM verdicts v
LEFT JOIN checked c ON c.line_id = v.line_id AND v.verdict = 'loaded'
