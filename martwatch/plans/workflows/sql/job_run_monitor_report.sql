-- Statuses, durations and cost of the watched jobs in the report week.
SELECT count(*) AS total, count(*) FILTER (status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (status = 'FAILED') AS failed, count(*) FILTER (status = 'TIMEOUT') AS timeout,
       count(*) FILTER (status = 'RUNNING') AS running, count(*) FILTER (status = 'STOPPED') AS stopped,
       min(seconds) AS min_s, max(seconds) AS max_s, avg(seconds) AS avg_s, median(seconds) AS median_s,
       coalesce(sum(cost), 0) AS total_cost, coalesce(avg(cost), 0) AS average_cost
FROM (SELECT *, if(execution_time_sec > 0, execution_time_sec, NULL) AS seconds FROM job_run_history)
WHERE job_name GLOB 'raw-to-base-*-eu-west-1' AND start_time BETWEEN '2025-03-08' AND '2025-03-15'
