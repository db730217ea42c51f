"""Build session cost estimates, based on executor counts and the worker settings requested by containers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwatch.functions.documents import parse_json_object
from martwatch.operators.execution import reuse_shuffle, repartition_small_scan
from martwatch.operators.rows import latest_rows
from martwatch.operators.statistics import count_values
from martwatch.plans.metrics.dictionary import ACTIVE_EXECUTORS
from martwatch.plans.metrics.series import BUCKET_DURATION, ROLLUP_RUN_ID
from martwatch.plans.pricing import USD_PER_DPU_HOUR, resolve_billed_worker
from martwatch.plans.runs.events import (
    CONTAINER_START,
    LOG_ORDER,
    parse_events,
    parse_lines,
)

RUN_SETTINGS = ("worker_type", "workers", "glue_session_id", "command", "region")
START_LINE_SCHEMA = ", ".join(f"{field} string" for field in ("event", *RUN_SETTINGS))


def get_latest_settings(lines: DataFrame) -> DataFrame:
    """Return one row with each setting's latest non-null value across containers, plus the worker size."""
    starts = parse_lines(lines, CONTAINER_START, schema=START_LINE_SCHEMA).filter(
        F.col("event") == CONTAINER_START
    )
    sort_key = F.struct(*LOG_ORDER)
    settings = starts.agg(
        *(
            F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
            for name in RUN_SETTINGS
        )
    )
    typed_settings = settings.withColumns(
        {
            "workers": F.col("workers").try_cast("double").try_cast("int"),
            "worker": resolve_billed_worker(F.col("worker_type")),
        }
    )
    return typed_settings.select(*RUN_SETTINGS, "worker.*")


def _sum_worker_hours() -> Column:
    """Sum executor counts into worker-hours. Each count covers one time bucket, with one worker added for the driver."""
    return (F.sum(F.col("value") + 1) * (BUCKET_DURATION / timedelta(hours=1))).alias(
        "worker_hours"
    )


def _build_cost_columns() -> list[Column | str]:
    dpu_hours = F.col("worker_hours") * F.col("worker.dpu_per_worker")
    return [
        "worker.billed_type",
        dpu_hours.alias("dpu_hours"),
        (dpu_hours * USD_PER_DPU_HOUR).alias("cost"),
    ]


def _filter_executor_counts(series: DataFrame) -> DataFrame:
    return series.filter(F.col("metric_name") == ACTIVE_EXECUTORS)


def compute_cost_by_entity(series: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute DPU-hours and cost per entity under `get_latest_settings`, preferring session rows over rollups."""
    usage = (
        _filter_executor_counts(series)
        .groupBy("entity", (F.col("run_id_type") != ROLLUP_RUN_ID).alias("of_sessions"))
        .agg(
            _sum_worker_hours(),
            F.avg("value").alias("avg_executors"),
            F.max("value").alias("peak_executors"),
        )
    )
    worker = settings.select(F.struct("billed_type", "dpu_per_worker")).scalar()
    entity_usage = latest_rows(usage, ["entity"], ["of_sessions"]).withColumn(
        "worker", worker
    )
    return entity_usage.select(
        "entity", *_build_cost_columns(), "avg_executors", "peak_executors"
    )


def compute_session_cost_and_outcomes(lines: DataFrame, series: DataFrame) -> DataFrame:
    """Each session's containers, passed and failed finishes, and cost, which is null without metrics.

    A container belongs to the session that its last start line names.
    """
    is_start = F.col("code") == CONTAINER_START
    is_node_outcome = F.col("status").isin("OK", "error") & (F.col("unique_id") != "")
    events = parse_events(repartition_small_scan(lines, "event_id")).filter(
        is_start | is_node_outcome
    )
    events = events.withColumn("line", F.when(is_start, F.col("detail")))
    events = reuse_shuffle(
        events.select(*LOG_ORDER, "log_stream", "status", "line").distinct()
    )
    latest_starts = latest_rows(
        events.filter(F.isnotnull("line")), ["log_stream"], LOG_ORDER
    )
    containers = latest_starts.select(
        "log_stream",
        *LOG_ORDER,
        parse_json_object("line", START_LINE_SCHEMA).alias("settings"),
    )
    outcomes = events.groupBy("log_stream").agg(
        *count_values("status", {"passed": "OK", "failed": "error"})
    )
    sessions = (
        containers.filter("settings.glue_session_id != ''")
        .join(outcomes, "log_stream")
        .groupBy(F.col("settings.glue_session_id").alias("session_id"))
        .agg(
            F.count("*").alias("containers"),
            F.sum("passed").alias("passed"),
            F.sum("failed").alias("failed"),
            resolve_billed_worker(
                F.max_by("settings.worker_type", F.struct(*LOG_ORDER))
            ).alias("worker"),
        )
    )
    usage = (
        _filter_executor_counts(series)
        .groupBy(F.col("job_run_id").alias("session_id"))
        .agg(_sum_worker_hours())
    )
    return sessions.join(usage, "session_id", "left").select(
        "session_id", "containers", "passed", "failed", *_build_cost_columns()
    )
