-- The settings in the containers' start lines.
SELECT (logged_at, event_id) AS place, log_stream, line ->> 'worker_type' AS worker_type,
       try_cast(line ->> 'workers' AS INT) AS workers, line ->> 'glue_session_id' AS glue_session_id,
       line ->> 'command' AS command, line ->> 'region' AS region
FROM json_log_lines
WHERE (line ->> 'event') = 'container_start'
