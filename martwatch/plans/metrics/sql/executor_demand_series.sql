-- Each executor count and the nearest reading of needed executors, by comparing with all of them.
SELECT entity, job_name, job_run_id, bucket_start, 'Active Executors' AS series, value AS executors
FROM active_executors
UNION ALL
SELECT entity, a.job_name, a.job_run_id, a.bucket_start, 'Max Needed',
       first(d.value ORDER BY abs(epoch(d.bucket_start) - epoch(a.bucket_start)), d.bucket_start,
             d.job_run_id DESC, d.job_name DESC)
FROM active_executors a JOIN session_metric_series d USING (entity)
WHERE d.metric_name = 'glue.driver.ExecutorAllocationManager.executors.numberMaxNeededExecutors'
GROUP BY entity, a.job_name, a.job_run_id, a.bucket_start
