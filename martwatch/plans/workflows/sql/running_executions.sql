-- The executions last seen running.
SELECT execution_arn, execution_name, bde_name, start_time,
       (epoch_us(TIMESTAMP '2025-03-15') - epoch_us(start_time)) / 1e6 AS elapsed_seconds,
       count(*) OVER (PARTITION BY bde_name) AS running_in_bde
FROM executions_with_bde
WHERE status = 'RUNNING'
