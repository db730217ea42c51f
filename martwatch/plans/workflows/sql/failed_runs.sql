-- The failures of both kinds, numbered from the newest.
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY start_time DESC, run_id) AS position
FROM (
    SELECT 'execution' AS kind, execution_arn AS run_id, execution_name AS name, environment, status, start_time,
           stop_time AS end_time, duration_seconds AS seconds, error_name, error_cause AS reason
    FROM execution_history WHERE status IN ('FAILED', 'TIMED_OUT')
    UNION ALL
    SELECT 'job_run', job_run_id, job_name, NULL, status, start_time,
           completion_time, execution_time_sec, NULL, error_message
    FROM job_run_history WHERE status IN ('FAILED', 'TIMEOUT')
)
