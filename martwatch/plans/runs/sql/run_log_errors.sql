-- The error-level lines.
SELECT event_id, stamp AS "timestamp", coalesce(line ->> '$.info.invocation_id', '') AS invocation_id,
       coalesce(nullif(line ->> '$.data.node_info.node_name', ''),
                string_split(nullif(line ->> '$.data.node_info.unique_id', ''), '.')[-1]) AS entity_name,
       coalesce(nullif(line ->> '$.data.run_result.message', ''), nullif(line ->> '$.data.exc', ''),
                line ->> '$.info.msg', '') AS error_message
FROM json_log_lines
WHERE (line ->> '$.info.level') = 'error'
