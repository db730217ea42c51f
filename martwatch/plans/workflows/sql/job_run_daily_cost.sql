-- Each job's runs and cost by day.
SELECT job_name, start_time::DATE AS run_date, count(*) AS runs,
       count(*) FILTER (status IN ('FAILED', 'TIMEOUT')) AS failures,
       sum(cost) AS total_cost, sum(cost) / count(*) AS average_cost,
       coalesce(sum(cost) FILTER (status IN ('FAILED', 'TIMEOUT')), 0) AS failed_cost
FROM job_run_history
GROUP BY job_name, run_date
