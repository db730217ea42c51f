"""Workflow and batch job monitoring queries over an input folder.

`window` filters by start time and defaults to the last week for monitors. An empty filter collection matches all.
Monitors export their detail views to `details`, which defaults to a new folder under the checkpoint folder.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwatch.functions.text import is_selected
from martwatch.functions.times import ALL_TIME, TimeWindow
from martwatch.plans.defaults import resolve_report_period, report_time
from martwatch.plans.workflows import DEFAULT_PATTERN, executions, job_runs
from martwatch.plans.workflows.failures import list_failures
from martwatch.sources.inputs import read_input
from martwatch.sources.workspace import generate_temp_path

MONITORED_ENVIRONMENTS = ("prd2", "uat2", "sit1")


def _read_job_runs(spark: SparkSession, source: str, window: TimeWindow) -> DataFrame:
    return job_runs.history(read_input(spark, source, "batch_job_runs")).filter(
        window.contains("start_time")
    )


def _read_executions(
    spark: SparkSession, source: str, window: TimeWindow, environments: Collection[str]
) -> DataFrame:
    return execution_history(spark, source, window=window).filter(
        is_selected("environment", environments)
    )


def execution_history(
    spark: SparkSession,
    source: str,
    machines: Collection[str] = (),
    window: TimeWindow = ALL_TIME,
) -> DataFrame:
    """Return one normalized row per workflow execution, based on its latest poll."""
    return executions.build_history(
        read_input(spark, source, "execution_polls"), machines, window
    )


def execution_monitor_report(
    spark: SparkSession,
    source: str,
    pattern: str = DEFAULT_PATTERN,
    window: TimeWindow | None = None,
    environments: Collection[str] = MONITORED_ENVIRONMENTS,
    details: str | None = None,
) -> DataFrame:
    """Return status counts for matching state machines in a window and export detail views to `details`."""
    polls = read_input(spark, source, "execution_polls")
    monitor = executions.monitor_executions(
        polls, pattern, resolve_report_period(window)[0], environments
    )
    return monitor.export(
        details or generate_temp_path(spark, "execution_monitor")
    ).totals()


def bde_execution_drilldown(
    spark: SparkSession,
    source: str,
    pattern: str = DEFAULT_PATTERN,
    window: TimeWindow | None = None,
    now: datetime | None = None,
    environments: Collection[str] = (),
    bdes: Collection[str] = (),
    details: str | None = None,
) -> DataFrame:
    """List each business data entity's executions in a window, newest first, and export detail views to `details`."""
    window, now = resolve_report_period(window, now)
    monitor = executions.monitor_executions(
        read_input(spark, source, "execution_polls"), pattern, window, environments
    )
    return monitor.drill_down(
        details or generate_temp_path(spark, "bde_monitor"), now, bdes
    )


def execution_status_matrix(
    spark: SparkSession,
    source: str,
    window: TimeWindow = ALL_TIME,
    environments: Collection[str] = (),
) -> DataFrame:
    """Count executions by environment and status."""
    return executions.count_by_environment_and_status(
        _read_executions(spark, source, window, environments)
    )


def execution_environment_totals(
    spark: SparkSession,
    source: str,
    window: TimeWindow = ALL_TIME,
    environments: Collection[str] = (),
) -> DataFrame:
    """Return one row per environment with a count for each standard status."""
    return executions.compute_status_totals(
        _read_executions(spark, source, window, environments), "environment"
    )


def execution_duration_stats(
    spark: SparkSession,
    source: str,
    window: TimeWindow = ALL_TIME,
    environments: Collection[str] = (),
) -> DataFrame:
    """Compute exact execution duration statistics per environment."""
    return executions.compute_duration_statistics(
        _read_executions(spark, source, window, environments)
    )


def execution_duration_quantiles_approx(
    spark: SparkSession,
    source: str,
    window: TimeWindow = ALL_TIME,
    environments: Collection[str] = (),
) -> DataFrame:
    """Compute the approximate median and tail quantiles of execution duration per environment."""
    return executions.compute_duration_quantiles(
        _read_executions(spark, source, window, environments)
    )


def execution_error_frequency(
    spark: SparkSession,
    source: str,
    window: TimeWindow = ALL_TIME,
    environments: Collection[str] = (),
) -> DataFrame:
    """Rank the errors of failed executions by frequency."""
    return executions.rank_errors_by_frequency(
        _read_executions(spark, source, window, environments)
    )


def bde_performance(
    spark: SparkSession,
    source: str,
    window: TimeWindow = ALL_TIME,
    environments: Collection[str] = (),
) -> DataFrame:
    """Summarize durations and success rate per business data entity, slowest first."""
    return executions.summarize_performance_by_bde(
        _read_executions(spark, source, window, environments)
    )


def running_executions(
    spark: SparkSession,
    source: str,
    now: datetime | None = None,
    window: TimeWindow = ALL_TIME,
    environments: Collection[str] = (),
) -> DataFrame:
    """Return the executions that were still running as of their latest poll."""
    return executions.get_running_executions(
        _read_executions(spark, source, window, environments), report_time(now)
    )


def job_run_history(spark: SparkSession, source: str) -> DataFrame:
    """Return one normalized row per batch job run, newest first; skip and warn about invalid start times."""
    raw_runs = read_input(spark, source, "batch_job_runs")
    job_runs.report_skipped_runs(raw_runs)
    return job_runs.sort_newest_first(job_runs.history(raw_runs))


def job_run_monitor_report(
    spark: SparkSession,
    source: str,
    pattern: str = DEFAULT_PATTERN,
    window: TimeWindow | None = None,
    details: str | None = None,
) -> DataFrame:
    """Summarize statuses, durations and cost for matching jobs in a window and export their runs to `details`."""
    monitor = job_runs.monitor_job_runs(
        read_input(spark, source, "batch_job_runs"),
        pattern,
        resolve_report_period(window)[0],
    )
    return monitor.export(
        details or generate_temp_path(spark, "job_run_monitor")
    ).totals()


def job_run_daily_cost(
    spark: SparkSession, source: str, window: TimeWindow = ALL_TIME
) -> DataFrame:
    """Aggregate run count, failure count and estimated cost per batch job and day."""
    return job_runs.compute_daily_cost(_read_job_runs(spark, source, window))


def failed_runs(
    spark: SparkSession, source: str, window: TimeWindow = ALL_TIME
) -> DataFrame:
    """List failed executions and job runs with their reasons, ranked newest first within each kind."""
    return list_failures(
        execution_history(spark, source, window=window),
        _read_job_runs(spark, source, window),
    )
