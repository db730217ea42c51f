-- Six peaks and the number of sessions of each entity.
SELECT entity,
       (SELECT count(DISTINCT job_run_id) FROM session_metric_series s
        WHERE s.entity = m.entity AND job_run_id <> 'ALL') AS sessions,
       max(peak) FILTER (metric_name = 'glue.ALL.jvm.heap.usage') AS heap_usage,
       max(peak) FILTER (metric_name = 'glue.ALL.system.cpuSystemLoad') AS cpu_load,
       max(peak) FILTER (metric_name = 'glue.ALL.s3.filesystem.read_bytes') AS read_bytes,
       max(peak) FILTER (metric_name = 'glue.ALL.s3.filesystem.write_bytes') AS write_bytes,
       max(peak) FILTER (metric_name = 'glue.driver.aggregate.numFailedTasks') AS failed_tasks,
       max(peak) FILTER (metric_name = 'glue.driver.aggregate.shuffleBytesWritten') AS shuffle_bytes
FROM metric_summary m
GROUP BY entity
