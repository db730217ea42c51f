-- The job runs with a readable start.
SELECT job_run_id, job_name, coalesce(job_run_state, '') AS status,
       timezone('UTC', try_cast(started_on || if(started_on SIMILAR TO '.*T[0-9:.]+', 'Z', '') AS TIMESTAMPTZ))
           AS start_time,
       timezone('UTC', try_cast(completed_on || if(completed_on SIMILAR TO '.*T[0-9:.]+', 'Z', '') AS TIMESTAMPTZ))
           AS completion_time,
       coalesce(execution_time, 0)::DOUBLE AS execution_time_sec,
       coalesce(max_capacity, number_of_workers, 0) AS dpu_count,
       coalesce(error_message, '') AS error_message,
       dpu_count * execution_time_sec / 3600 * 0.44 AS cost
FROM batch_job_runs
WHERE start_time IS NOT NULL
