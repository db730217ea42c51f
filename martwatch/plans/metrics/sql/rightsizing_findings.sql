-- The findings of each entity with executor counts.
WITH measures AS (
    SELECT entity, (SELECT avg(value) FROM active_executors a WHERE a.entity = s.entity) AS active,
           round(max(value) FILTER (metric_name = 'glue.ALL.jvm.heap.usage'), 9) AS heap,
           round(max(value) FILTER (metric_name = 'glue.ALL.system.cpuSystemLoad'), 9) AS cpu,
           sum(value) FILTER (metric_name = 'glue.driver.BlockManager.disk.diskSpaceUsed_MB') AS spill,
           sum(value) FILTER (metric_name = 'glue.driver.aggregate.numFailedTasks') AS failed,
           avg(value) FILTER (
               metric_name = 'glue.driver.ExecutorAllocationManager.executors.numberMaxNeededExecutors') AS needed
    FROM session_metric_series s GROUP BY entity
), judged AS (
    SELECT entity, unnest(['memory', 'cpu', 'spill', 'tasks', 'scaling']) AS area,
           unnest([
               CASE WHEN heap > 0.9 THEN 'Memory Critical' WHEN heap > 0.75 THEN 'Memory Elevated'
                    WHEN heap >= 0.4 THEN 'Memory OK' WHEN heap > 0 THEN 'Memory Under-utilized' END,
               CASE WHEN cpu > 0.85 THEN 'CPU Saturated' WHEN cpu >= 0.2 THEN 'CPU OK'
                    WHEN cpu > 0 THEN 'CPU Under-utilized' END,
               CASE WHEN spill > 0 THEN 'Disk Spill Detected' END,
               CASE WHEN failed > 0 THEN 'Task Failures' END,
               CASE WHEN ratio < 0.5 THEN 'Scaling Lag' WHEN ratio > 2 THEN 'Over-provisioned Executors' END
           ]) AS finding,
           unnest([heap, cpu, spill, failed, ratio]) AS measure
    FROM (SELECT *, if(active > 0 AND needed > 0, round(active / needed, 9), NULL) AS ratio FROM measures)
    WHERE active IS NOT NULL
)
SELECT * FROM judged WHERE finding IS NOT NULL
