-- The status counts of the watched machines in the report week.
SELECT count(*) AS total, count(*) FILTER (status = 'RUNNING') AS running,
       count(*) FILTER (status = 'SUCCEEDED') AS succeeded, count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status = 'TIMED_OUT') AS timed_out, count(*) FILTER (status = 'ABORTED') AS aborted
FROM execution_history
WHERE split_part(state_machine_arn, ':', -1) GLOB 'raw-to-base-*-eu-west-1'
  AND start_time BETWEEN '2025-03-08' AND '2025-03-15' AND environment IN ('prd2', 'uat2', 'sit1')
