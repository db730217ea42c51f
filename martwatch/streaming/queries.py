"""Entry points that run each streaming job on an input directory until all available data is processed.

A job stores its state and output in `target`, which defaults to a new subdirectory of the shared directory.
Rerunning with the same `target` processes only the files added since the previous run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwatch.plans.defaults import report_time
from martwatch.plans.warehouse.dimensions import (
    CUSTOMER_CONTACTS,
    CUSTOMERS,
    build_full_history,
)
from martwatch.sources.inputs import read_input, stream_input
from martwatch.sources.workspace import generate_temp_path
from martwatch.streaming.alerts import InactivityAlerts
from martwatch.streaming.logs import (
    CompletionTracker,
    EventIngest,
    LiveBuffer,
    LiveModelStatus,
    LiveRecords,
)
from martwatch.streaming.monitoring import CurrentExecutions, MetricBuckets
from martwatch.streaming.warehouse import (
    DimensionUpdater,
    LiveOrderFacts,
    build_order_changes,
)


def run_events_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest the log into a table of deduplicated run events."""
    job = EventIngest(spark, target or generate_temp_path(spark, "event_ingest"))
    return job.catch_up(stream_input(spark, source, "run_log_lines"))


def run_records_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the run records from the log."""
    job = LiveRecords(spark, target or generate_temp_path(spark, "live_records"))
    return job.catch_up(stream_input(spark, source, "run_log_lines"))


def live_model_status_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Incrementally update each model's status from the log and return it as of `now`."""
    job = LiveModelStatus(
        spark,
        target or generate_temp_path(spark, "live_status"),
        clock=lambda: report_time(now),
    )
    return job.catch_up(stream_input(spark, source, "run_log_lines"))


def completed_invocations_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Record each invocation's completion as the log reports it."""
    job = CompletionTracker(spark, target or generate_temp_path(spark, "completions"))
    return job.catch_up(stream_input(spark, source, "run_log_lines"))


def live_monitor_buffer_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Buffer recent log records, trimming the buffer to 15 minutes whenever it spans more than 30."""
    job = LiveBuffer(
        spark,
        target or generate_temp_path(spark, "live_buffer"),
        clock=lambda: report_time(now),
    )
    return job.catch_up(stream_input(spark, source, "run_log_lines"))


def silent_invocations_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Alert on each unfinished invocation with no log activity for over 30 minutes as of `now`."""
    job = InactivityAlerts(
        spark,
        target or generate_temp_path(spark, "silence_alerts"),
        clock=lambda: report_time(now),
    )
    return job.catch_up(stream_input(spark, source, "run_log_lines"))


def metric_buckets_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally aggregate the samples of all gauges into five-minute buckets."""
    job = MetricBuckets(spark, target or generate_temp_path(spark, "metric_buckets"))
    return job.catch_up(stream_input(spark, source, "metric_samples"))


def execution_upsert_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert poll results to maintain one current row per workflow execution."""
    job = CurrentExecutions(
        spark, target or generate_temp_path(spark, "current_executions")
    )
    return job.catch_up(stream_input(spark, source, "execution_polls"))


def customer_change_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply incoming customer change records to the customer contacts dimension."""
    job = DimensionUpdater(
        spark,
        target or generate_temp_path(spark, "customer_changes"),
        CUSTOMER_CONTACTS,
    )
    return job.catch_up(stream_input(spark, source, "src_customers"))


def fact_orders_stream(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain one fact row per order from the order and item streams, regardless of which arrives first."""
    customers = build_full_history(
        read_input(spark, source, "src_customers"), CUSTOMERS
    )
    job = LiveOrderFacts(
        spark, target or generate_temp_path(spark, "live_orders"), customers
    )
    orders = stream_input(spark, source, "src_orders")
    items = stream_input(spark, source, "src_order_items")
    return job.catch_up(build_order_changes(orders, items))
