-- The last value of each setting, and the size of that worker type.
SELECT *
FROM (
    SELECT arg_max(worker_type, place) AS worker_type, arg_max(workers, place) AS workers,
           arg_max(glue_session_id, place) AS glue_session_id, arg_max(command, place) AS command,
           arg_max(region, place) AS region
    FROM container_starts
)
JOIN worker_sizes ON billed_type = if(worker_type IN ('G.025X', 'G.2X', 'Z.2X'), worker_type, 'G.1X')
