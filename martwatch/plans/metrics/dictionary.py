"""Names and display metadata for the metrics published by the managed Spark service."""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAP_USAGE = "glue.ALL.jvm.heap.usage"
CPU_LOAD = "glue.ALL.system.cpuSystemLoad"
DISK_SPILL = "glue.driver.BlockManager.disk.diskSpaceUsed_MB"
BYTES_READ = "glue.ALL.s3.filesystem.read_bytes"
BYTES_WRITTEN = "glue.ALL.s3.filesystem.write_bytes"
RECORDS_READ = "glue.driver.aggregate.recordsRead"
SHUFFLE_WRITTEN = "glue.driver.aggregate.shuffleBytesWritten"
FAILED_TASKS = "glue.driver.aggregate.numFailedTasks"
ACTIVE_EXECUTORS = "glue.driver.ExecutorAllocationManager.executors.numberAllExecutors"
NEEDED_EXECUTORS = (
    "glue.driver.ExecutorAllocationManager.executors.numberMaxNeededExecutors"
)


class MetricMetadata(NamedTuple):
    """Display metadata for a metric."""

    label: str
    unit: str
    description: str


# Metric metadata, keyed by category and then by the service's metric name.
KNOWN_METRICS = {
    "Resource Utilization": {
        HEAP_USAGE: MetricMetadata(
            "Heap Usage (ALL)", "ratio", "Share of the executors' heap that is in use"
        ),
        "glue.driver.jvm.heap.usage": MetricMetadata(
            "Driver Heap Usage", "ratio", "Share of the head node's heap in use"
        ),
        "glue.ALL.jvm.heap.used": MetricMetadata(
            "Heap Used (ALL)", "bytes", "Heap that the executors occupy"
        ),
        "glue.driver.jvm.heap.used": MetricMetadata(
            "Driver Heap Used", "bytes", "Heap that the head node occupies"
        ),
        CPU_LOAD: MetricMetadata(
            "CPU Load (ALL)", "ratio", "How busy the executors' processors are"
        ),
        "glue.driver.system.cpuSystemLoad": MetricMetadata(
            "Driver CPU Load", "ratio", "How busy the head node is"
        ),
        DISK_SPILL: MetricMetadata(
            "Disk Spill (MB)", "MB", "Blocks kept on disk for lack of memory"
        ),
    },
    "I/O & Data Volume": {
        BYTES_READ: MetricMetadata(
            "S3 Read (ALL)", "bytes", "Data that the executors fetched from storage"
        ),
        "glue.driver.s3.filesystem.read_bytes": MetricMetadata(
            "S3 Read (Driver)", "bytes", "Data the head node fetched"
        ),
        BYTES_WRITTEN: MetricMetadata(
            "S3 Write (ALL)", "bytes", "Data that the executors sent to storage"
        ),
        "glue.driver.s3.filesystem.write_bytes": MetricMetadata(
            "S3 Write (Driver)", "bytes", "Data the head node sent"
        ),
        "glue.driver.aggregate.bytesRead": MetricMetadata(
            "Total Bytes Read", "bytes", "Input of all finished tasks"
        ),
        RECORDS_READ: MetricMetadata(
            "Records Read", "count", "Input rows of all finished tasks"
        ),
    },
    "Shuffle & Task Performance": {
        SHUFFLE_WRITTEN: MetricMetadata(
            "Shuffle Written", "bytes", "Data handed from one stage to the next"
        ),
        "glue.driver.aggregate.shuffleLocalBytesRead": MetricMetadata(
            "Shuffle Local Read",
            "bytes",
            "Shuffle data that didn't have to cross the network",
        ),
        "glue.driver.aggregate.numCompletedStages": MetricMetadata(
            "Completed Stages", "count", "Stages that ran to the end"
        ),
        "glue.driver.aggregate.numCompletedTasks": MetricMetadata(
            "Completed Tasks", "count", "Tasks that ran to the end"
        ),
        FAILED_TASKS: MetricMetadata(
            "Failed Tasks", "count", "Task attempts that ended in an error"
        ),
        "glue.driver.aggregate.numKilledTasks": MetricMetadata(
            "Killed Tasks", "count", "Task attempts that were stopped"
        ),
        "glue.driver.aggregate.jvmGCTime": MetricMetadata(
            "GC Time", "ms", "Task time lost to reclaiming memory"
        ),
        "glue.driver.aggregate.elapsedTime": MetricMetadata(
            "Elapsed Time", "ms", "Running time of the job's work"
        ),
    },
    "Executor Scaling": {
        ACTIVE_EXECUTORS: MetricMetadata(
            "Active Executors", "count", "Executors that the session has"
        ),
        NEEDED_EXECUTORS: MetricMetadata(
            "Max Needed Executors",
            "count",
            "Executors that the pending tasks could keep busy",
        ),
    },
}


def enrich_metrics(metrics: DataFrame) -> DataFrame:
    """Add `label`, `unit`, `category` and `description`, using a map literal to avoid a join."""
    metadata_by_name = {
        name: {**metric._asdict(), "category": category}
        for category, category_metrics in KNOWN_METRICS.items()
        for name, metric in category_metrics.items()
    }
    schema = "map<string, struct<label string, unit string, category string, description string>>"
    metadata = F.try_element_at(
        F.from_json(F.lit(json.dumps(metadata_by_name)), schema), "metric_name"
    )
    default_metadata = F.expr(
        "struct(metric_name AS label, '' AS unit, 'Other' AS category, '' AS description)"
    )
    return metrics.withColumn("entry", F.coalesce(metadata, default_metadata)).select(
        *metrics.columns, "entry.*"
    )
