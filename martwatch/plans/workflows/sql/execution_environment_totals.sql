-- Each environment's executions, with the usual statuses side by side.
SELECT environment, count(*) AS total, count(*) FILTER (status = 'RUNNING') AS running,
       count(*) FILTER (status = 'SUCCEEDED') AS succeeded, count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status = 'TIMED_OUT') AS timed_out, count(*) FILTER (status = 'ABORTED') AS aborted
FROM execution_history
GROUP BY environment
