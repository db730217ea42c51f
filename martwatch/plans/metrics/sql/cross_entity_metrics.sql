-- One figure per entity for eight metrics, from roll-up rows if the metric has any.
SELECT metric_name, entity, statistic, if(statistic = 'Peak', max(value), avg(value)) AS value
FROM (SELECT * FROM session_metric_series QUALIFY run_id_type = min(run_id_type) OVER (PARTITION BY metric_name))
JOIN (VALUES
    ('glue.ALL.s3.filesystem.read_bytes', 'Peak'), ('glue.ALL.s3.filesystem.write_bytes', 'Peak'),
    ('glue.driver.aggregate.shuffleBytesWritten', 'Peak'), ('glue.driver.aggregate.numFailedTasks', 'Peak'),
    ('glue.driver.aggregate.recordsRead', 'Peak'),
    ('glue.ALL.jvm.heap.usage', 'Average'), ('glue.ALL.system.cpuSystemLoad', 'Average'),
    ('glue.driver.ExecutorAllocationManager.executors.numberAllExecutors', 'Average')
) compared(metric_name, statistic) USING (metric_name)
GROUP BY metric_name, entity, statistic
