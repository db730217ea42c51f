-- The executions of the watched machines in the report week, for each BDE that has a known duration.
SELECT bde_name, row_number() OVER (PARTITION BY bde_name ORDER BY start_time DESC, execution_arn) AS position,
       execution_arn, execution_name, environment, status, start_time, stop_time, duration_seconds
FROM executions_with_bde
WHERE split_part(state_machine_arn, ':', -1) GLOB 'raw-to-base-*-eu-west-1'
  AND start_time BETWEEN '2025-03-08' AND '2025-03-15'
QUALIFY count(duration_seconds) OVER (PARTITION BY bde_name) > 0
