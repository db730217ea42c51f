-- Each entity's executor counts, from its sessions if these have any.
SELECT * FROM session_metric_series
WHERE metric_name = 'glue.driver.ExecutorAllocationManager.executors.numberAllExecutors'
QUALIFY run_id_type = max(run_id_type) OVER (PARTITION BY entity)
