-- The outcomes and the cost of each session that a container names.
WITH assigned AS (
    SELECT * FROM container_starts QUALIFY place = max(place) OVER (PARTITION BY log_stream)
), sessions AS (
    SELECT glue_session_id AS session_id, count(DISTINCT log_stream) AS containers,
           count(*) FILTER (status = 'OK') AS passed, count(*) FILTER (status = 'error') AS failed,
           last(worker_type ORDER BY place) AS worker_type
    FROM assigned LEFT JOIN node_steps USING (log_stream)
    WHERE glue_session_id <> ''
    GROUP BY glue_session_id
), used AS (
    SELECT job_run_id AS session_id, sum((value + 1) * 300 / 3600) AS worker_hours
    FROM session_metric_series
    WHERE metric_name = 'glue.driver.ExecutorAllocationManager.executors.numberAllExecutors'
    GROUP BY job_run_id
)
SELECT session_id, containers, passed, failed, billed_type,
       worker_hours * dpu_per_worker AS dpu_hours, dpu_hours * 0.44 AS cost
FROM sessions
JOIN worker_sizes ON billed_type = if(worker_type IN ('G.025X', 'G.2X', 'Z.2X'), worker_type, 'G.1X')
LEFT JOIN used USING (session_id)
