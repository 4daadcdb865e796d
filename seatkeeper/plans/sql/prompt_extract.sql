SELECT insert_id, log_time AS prompt_time, engine_id,
    payload ->> '$.request.query.parts[0].text' AS prompt
FROM (
    SELECT *, CASE WHEN json_valid(json_payload) THEN json_payload::JSON END AS payload
    FROM {{entries}}
)
WHERE log_name = 'projects/hq/logs/assist.api.example%2Fuser_activity'
    AND log_time IS NOT NULL
    AND json_type(payload, '$.request.query.parts[0].text') NOT IN ('NULL', 'OBJECT', 'ARRAY')
