-- The label, unit and category of the 23 known metrics.
WITH per_scope(suffix, label, unit) AS (VALUES
    ('jvm.heap.usage', 'Heap Usage', 'ratio'), ('jvm.heap.used', 'Heap Used', 'bytes'),
    ('system.cpuSystemLoad', 'CPU Load', 'ratio'),
    ('s3.filesystem.read_bytes', 'S3 Read', 'bytes'), ('s3.filesystem.write_bytes', 'S3 Write', 'bytes')
), totals(suffix, label, unit) AS (VALUES
    ('bytesRead', 'Total Bytes Read', 'bytes'), ('recordsRead', 'Records Read', 'count'),
    ('shuffleBytesWritten', 'Shuffle Written', 'bytes'), ('shuffleLocalBytesRead', 'Shuffle Local Read', 'bytes'),
    ('numCompletedStages', 'Completed Stages', 'count'), ('numCompletedTasks', 'Completed Tasks', 'count'),
    ('numFailedTasks', 'Failed Tasks', 'count'), ('numKilledTasks', 'Killed Tasks', 'count'),
    ('jvmGCTime', 'GC Time', 'ms'), ('elapsedTime', 'Elapsed Time', 'ms')
)
SELECT unnest(['glue.ALL.', 'glue.driver.']) || suffix AS metric_name,
       unnest([p.label || ' (ALL)', if(suffix LIKE 's3%', p.label || ' (Driver)', 'Driver ' || p.label)]) AS label,
       unit, if(suffix LIKE 's3%', 'I/O & Data Volume', 'Resource Utilization') AS category
FROM per_scope p
UNION ALL
SELECT 'glue.driver.aggregate.' || suffix, label, unit,
       if(suffix IN ('bytesRead', 'recordsRead'), 'I/O & Data Volume', 'Shuffle & Task Performance')
FROM totals
UNION ALL
SELECT 'glue.driver.BlockManager.disk.diskSpaceUsed_MB', 'Disk Spill (MB)', 'MB', 'Resource Utilization'
UNION ALL
SELECT 'glue.driver.ExecutorAllocationManager.executors.' || unnest(['numberAllExecutors', 'numberMaxNeededExecutors']),
       unnest(['Active Executors', 'Max Needed Executors']), 'count', 'Executor Scaling'
