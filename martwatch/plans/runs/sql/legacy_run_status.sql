-- The model statuses in the old record files.
WITH typed AS (
    SELECT *, bool_or(status IN ('EXECUTION_DURATION', 'EXECUTION_STATUS'))
        OVER (PARTITION BY file_id, invocation_id) AS closed
    FROM legacy_record_rows
)
SELECT file_id, invocation_id, entity, model_name,
       coalesce(arg_max(status, line) FILTER (status NOT LIKE 'MODEL%'),
                CASE WHEN bool_or(status = 'MODEL_END') THEN 'OK'
                     WHEN bool_or(closed) OR min(start_time) < TIMESTAMP '2025-03-14 23:30:00' THEN 'unknown'
                     ELSE 'running' END) AS final_status,
       min(start_time) AS start_time,
       if(bool_or(status = 'MODEL_END'), max(end_time), NULL) AS end_time,
       if(bool_or(status = 'MODEL_END'), max(duration), NULL) AS duration_s,
       first(thread ORDER BY line) AS thread
FROM typed
WHERE status IN ('MODEL_START', 'MODEL_END', 'OK', 'error', 'skipped', 'pass')
  AND invocation_id IS NOT NULL AND entity IS NOT NULL AND model_name IS NOT NULL
GROUP BY file_id, invocation_id, entity, model_name
