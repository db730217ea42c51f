-- The fourteen-column run records. DuckDB alone doesn't turn a sharp s into SS.
SELECT invocation_id, event_time AS "timestamp", entity, model_name, start_time, end_time, duration, '' AS status,
       'MODEL_START' AS record_type, 'Starting ' || model_name AS message, thread_name AS thread_info,
       resource_type, "materialized", '' AS error_message
FROM node_steps WHERE code = 'Q011'
UNION ALL
SELECT invocation_id, event_time, entity, model_name, start_time, end_time, duration, status,
       unnest(['MODEL_END', 'STATUS']),
       unnest(['Completed ', upper(replace(status, 'ß', 'ss')) || ' - ']) || model_name,
       thread_name, resource_type, "materialized", error_message
FROM node_steps WHERE code <> 'Q011'
UNION ALL
SELECT invocation_id, event_time, '', '', NULL, NULL, NULL,
       if(code = 'Z038', 'EXECUTION_STATUS', 'RUN_CONFIG') AS kind, kind,
       if(code = 'Z038', status_message, message), 'MainThread', '', '', ''
FROM events_with_lines WHERE code IN ('Z038', 'container_start')
UNION ALL
SELECT invocation_id, start_time, '', '', start_time, end_time, total_duration_s,
       'EXECUTION_DURATION', 'EXECUTION_DURATION',
       concat('Total execution time: ', total_duration_s, 's'), 'MainThread', '', '', ''
FROM invocation_summary
