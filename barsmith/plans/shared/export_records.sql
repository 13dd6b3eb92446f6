SELECT file_name, line_no,
    try_cast((doc -> 'partition')::VARCHAR AS BIGINT) AS partition_id,
    try_cast((doc -> 'offset')::VARCHAR AS BIGINT) AS log_offset,
    doc ->> 'key' AS symbol,
    doc ->> 'value' AS price_text,
    try_cast((doc -> 'timestamp')::VARCHAR AS BIGINT) AS time_ms,
    CASE WHEN time_ms BETWEEN 0 AND 253402300799999 THEN make_timestamptz(time_ms * 1000) END AS event_time
FROM (SELECT *, if(json_valid(line_text), line_text, NULL)::JSON AS doc FROM tick_lines)
WHERE json_type(doc, 'partition') LIKE '%BIGINT' AND partition_id IS NOT NULL
    AND json_type(doc, 'offset') LIKE '%BIGINT' AND log_offset IS NOT NULL
    AND coalesce(json_type(doc, 'key'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(doc, 'value'), 'NULL') IN ('VARCHAR', 'NULL')
    AND (coalesce(json_type(doc, 'timestamp'), 'NULL') = 'NULL'
        OR json_type(doc, 'timestamp') LIKE '%BIGINT' AND time_ms IS NOT NULL)
