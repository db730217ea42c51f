"""Streaming jobs that process metric samples and execution polls."""

from pyspark.sql import DataFrame, SparkSession

from martwatch.plans.metrics.series import compute_bucket_statistics, merge_buckets
from martwatch.plans.workflows.executions import normalize_executions, latest_polls
from martwatch.sources.table import KeyedTable
from martwatch.streaming.job import StreamJob


class MetricBuckets(StreamJob):
    """Maintains five statistics per metric and five-minute bucket. Late samples are never dropped."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder, KeyedTable(spark, f"{folder}/buckets", merge_buckets))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(compute_bucket_statistics(batch), batch_id=batch_id)


class CurrentExecutions(StreamJob):
    """Stores each execution's latest poll, even if its start time is invalid, so that it supersedes older polls."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            folder, KeyedTable(spark, f"{folder}/executions", latest_polls)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(latest_polls(batch), batch_id=batch_id)

    def read(self) -> DataFrame:
        return normalize_executions(self.table.read())
