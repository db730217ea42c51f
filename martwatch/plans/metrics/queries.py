"""Resource metric jobs that read from an input directory.

Samples are filtered by time `window`, session `naming` convention and `entities` (all entities if empty).
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from martwatch.functions.times import ALL_TIME, TimeWindow
from martwatch.plans.defaults import resolve_report_period
from martwatch.plans.metrics import cost, sizing, summaries
from martwatch.plans.metrics.dictionary import enrich_metrics
from martwatch.plans.metrics.monitor import monitor_metrics
from martwatch.plans.metrics.series import (
    DEFAULT_NAMING,
    SessionNaming,
    build_session_series,
)
from martwatch.sources.inputs import read_input
from martwatch.sources.workspace import generate_temp_path


def _read_log_lines(spark: SparkSession, source: str, window: TimeWindow) -> DataFrame:
    return read_input(spark, source, "run_log_lines").filter(
        window.contains("logged_at")
    )


def session_metric_series(
    spark: SparkSession,
    source: str,
    window: TimeWindow = ALL_TIME,
    entities: Collection[str] = (),
    naming: SessionNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Return five-minute averages per metric and build session, labeled with the session's entity."""
    return build_session_series(
        read_input(spark, source, "metric_samples"), naming, entities, window
    )


def metric_series_enriched(
    spark: SparkSession,
    source: str,
    window: TimeWindow = ALL_TIME,
    entities: Collection[str] = (),
    naming: SessionNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Return the session series with each metric's label, unit, category and description."""
    return enrich_metrics(
        session_metric_series(spark, source, window, entities, naming)
    )


def metric_summary(
    spark: SparkSession,
    source: str,
    window: TimeWindow = ALL_TIME,
    entities: Collection[str] = (),
    naming: SessionNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Return the average, peak and total per entity and metric."""
    return summaries.summarize_by_entity(
        session_metric_series(spark, source, window, entities, naming)
    )


def entity_health_kpis(
    spark: SparkSession,
    source: str,
    window: TimeWindow = ALL_TIME,
    entities: Collection[str] = (),
    naming: SessionNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Return each entity's session count and peak values for six health indicators."""
    return summaries.compute_health_indicators(
        session_metric_series(spark, source, window, entities, naming)
    )


def cross_entity_metrics(
    spark: SparkSession,
    source: str,
    window: TimeWindow = ALL_TIME,
    entities: Collection[str] = (),
    naming: SessionNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Compare entities across eight metrics."""
    return summaries.compare_entities(
        session_metric_series(spark, source, window, entities, naming)
    )


def rightsizing_findings(
    spark: SparkSession,
    source: str,
    window: TimeWindow = ALL_TIME,
    entities: Collection[str] = (),
    naming: SessionNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Return each entity's right-sizing findings for memory, CPU, spill, failed tasks and scaling."""
    return sizing.compute_sizing_findings(
        session_metric_series(spark, source, window, entities, naming)
    )


def executor_demand_series(
    spark: SparkSession,
    source: str,
    window: TimeWindow = ALL_TIME,
    entities: Collection[str] = (),
    naming: SessionNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Return a time series of active versus needed executors for each entity."""
    return sizing.compare_active_and_needed_executors(
        session_metric_series(spark, source, window, entities, naming)
    )


def entity_dpu_cost(
    spark: SparkSession,
    source: str,
    window: TimeWindow = ALL_TIME,
    entities: Collection[str] = (),
    naming: SessionNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Estimate DPU-hours and cost per entity using the latest worker type."""
    series = session_metric_series(spark, source, window, entities, naming)
    return cost.compute_cost_by_entity(series, latest_run_config(spark, source, window))


def latest_run_config(
    spark: SparkSession, source: str, window: TimeWindow = ALL_TIME
) -> DataFrame:
    """Return the latest worker settings from container start events as a single row."""
    return cost.get_latest_settings(_read_log_lines(spark, source, window))


def session_cost_outcomes(
    spark: SparkSession,
    source: str,
    window: TimeWindow = ALL_TIME,
    naming: SessionNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Return the cost and node outcome counts for each build session."""
    series = session_metric_series(spark, source, window, naming=naming)
    return cost.compute_session_cost_and_outcomes(
        _read_log_lines(spark, source, window), series
    )


def metric_monitor_report(
    spark: SparkSession,
    source: str,
    window: TimeWindow | None = None,
    entities: Collection[str] = (),
    naming: SessionNaming = DEFAULT_NAMING,
    details: str | None = None,
) -> DataFrame:
    """Report health, cost and provisioning per entity (last week by default); export the other views to `details`."""
    window, _ = resolve_report_period(window)
    samples = read_input(spark, source, "metric_samples")
    lines = read_input(spark, source, "run_log_lines")
    monitor = monitor_metrics(samples, lines, window, naming, entities)
    return monitor.export(
        details or generate_temp_path(spark, "metric_monitor")
    ).report()
