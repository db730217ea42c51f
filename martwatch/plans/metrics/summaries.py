"""Summaries of the session series by entity.

Where rollup rows take precedence, both rollup and session rows are aggregated before choosing between
them. This keeps the rows of a skewed entity or metric from being shuffled to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwatch.operators.execution import reuse_shuffle
from martwatch.operators.joins import adaptive_join
from martwatch.plans.metrics import dictionary as names
from martwatch.plans.metrics.series import ROLLUP_RUN_ID

HEALTH_INDICATORS = {
    "heap_usage": names.HEAP_USAGE,
    "cpu_load": names.CPU_LOAD,
    "read_bytes": names.BYTES_READ,
    "write_bytes": names.BYTES_WRITTEN,
    "failed_tasks": names.FAILED_TASKS,
    "shuffle_bytes": names.SHUFFLE_WRITTEN,
}

# Entities are compared by the peak of cumulative metrics and the average of level (point-in-time) metrics.
CUMULATIVE_METRICS = (
    names.BYTES_READ,
    names.BYTES_WRITTEN,
    names.SHUFFLE_WRITTEN,
    names.FAILED_TASKS,
    names.RECORDS_READ,
)
LEVEL_METRICS = (names.HEAP_USAGE, names.CPU_LOAD, names.ACTIVE_EXECUTORS)


def _aggregate_preferring_rollups(series: DataFrame, group_key: str) -> DataFrame:
    """Aggregate by entity and metric, using only rollup rows for each `group_key` value that has any."""
    statistics = reuse_shuffle(
        series.groupBy(
            "entity",
            "metric_name",
            (F.col("run_id_type") == ROLLUP_RUN_ID).alias("roll_up"),
        ).agg(
            F.avg("value").alias("average"),
            F.max("value").alias("peak"),
            F.sum("value").alias("total"),
            F.count("*").alias("samples"),
        )
    )
    preferred_sources = statistics.groupBy(group_key).agg(
        F.bool_or("roll_up").alias("roll_up")
    )
    return adaptive_join(
        statistics, preferred_sources, [group_key, "roll_up"], "left_semi"
    )


def summarize_by_entity(series: DataFrame) -> DataFrame:
    """Compute each metric's average, peak and total, sorted by entity, category and label.

    If an entity has rollup rows, only those are used.
    """
    enriched = names.enrich_metrics(
        _aggregate_preferring_rollups(series, "entity")
    ).orderBy("entity", "category", "label")
    return enriched.select(
        "entity",
        "metric_name",
        "unit",
        "category",
        "average",
        "peak",
        "total",
        "samples",
    )


def compute_health_indicators(series: DataFrame) -> DataFrame:
    """Compute each entity's session count and the peaks of six metrics, consistent with `summarize_by_entity`."""
    is_rollup = F.col("run_id_type") == ROLLUP_RUN_ID
    metric = F.col("metric_name")
    value = F.col("value")
    peaks = [
        F.when(F.bool_or(is_rollup), F.max(F.when(is_rollup & (metric == name), value)))
        .otherwise(F.max(F.when(metric == name, value)))
        .alias(indicator)
        for indicator, name in HEALTH_INDICATORS.items()
    ]
    session_count = F.count_distinct(F.when(~is_rollup, F.col("job_run_id")))
    return series.groupBy("entity").agg(session_count.alias("sessions"), *peaks)


def compare_entities(series: DataFrame) -> DataFrame:
    """Return the peak or average of eight metrics per entity, using only rollup rows if the metric has any."""
    metric = F.col("metric_name")
    statistics = _aggregate_preferring_rollups(
        series.filter(metric.isin(*CUMULATIVE_METRICS, *LEVEL_METRICS)), "metric_name"
    )
    is_cumulative = metric.isin(*CUMULATIVE_METRICS)
    return statistics.select(
        "metric_name",
        "entity",
        F.when(is_cumulative, "Peak").otherwise("Average").alias("statistic"),
        F.when(is_cumulative, F.col("peak")).otherwise(F.col("average")).alias("value"),
    )
