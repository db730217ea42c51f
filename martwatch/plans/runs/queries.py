"""Build monitor jobs that run on an input directory.

`window` filters lines by log time; for a monitor it defaults to the last week. An empty selection means no filter.
Jobs with output write it to `target` or `details`, by default a new directory inside the shared workspace.
"""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from martwatch.functions.text import is_selected
from martwatch.functions.times import ALL_TIME, TimeWindow
from martwatch.operators.execution import materialize
from martwatch.operators.rows import count_rows
from martwatch.plans.defaults import resolve_report_period, report_time
from martwatch.plans.metrics.series import build_session_series
from martwatch.plans.runs import dump, events, status, summaries
from martwatch.plans.runs.incremental import RecordBuffer
from martwatch.plans.runs.records import RunLog
from martwatch.plans.runs.row_counts import build_row_count_history
from martwatch.sources.inputs import read_input
from martwatch.sources.table import Table
from martwatch.sources.workspace import generate_temp_path

REFRESH_INTERVAL = timedelta(minutes=10)


def _read_log_lines(spark: SparkSession, source: str) -> DataFrame:
    return read_input(spark, source, "run_log_lines")


def run_log_events(
    spark: SparkSession, source: str, window: TimeWindow = ALL_TIME
) -> DataFrame:
    """Return container starts, node starts, finishes and run totals as typed, deduplicated events."""
    return events.get_run_events(_read_log_lines(spark, source), window).drop(
        *events.EVENT_PAYLOAD_COLUMNS
    )


def node_finishes(
    spark: SparkSession,
    source: str,
    window: TimeWindow = ALL_TIME,
    invocations: Collection[str] = (),
) -> DataFrame:
    """Return each model or test finish event, paired with its start."""
    return RunLog.from_lines(
        _read_log_lines(spark, source), window, invocations
    ).finishes()


def run_log_errors(
    spark: SparkSession,
    source: str,
    start: datetime | None = None,
    hours: float | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Return error lines in the `hours` after `start`, or else before `now`. Defaults to all time."""
    window = TimeWindow(start)
    if hours is not None:
        start = start or report_time(now) - timedelta(hours=hours)
        window = TimeWindow(start, start + timedelta(hours=hours))
    return events.get_error_lines(_read_log_lines(spark, source), window)


def earliest_run_lines(
    spark: SparkSession, source: str, limit: int = 10_000
) -> DataFrame:
    """Return the earliest raw lines that mention a run event."""
    return events.get_earliest_event_lines(_read_log_lines(spark, source), limit)


def model_row_count_history(
    spark: SparkSession, source: str, window: TimeWindow = ALL_TIME
) -> DataFrame:
    """Return the logged row count per build and table, with its change from the previous build."""
    return build_row_count_history(_read_log_lines(spark, source), window)


def run_records_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Refresh the monitor's record buffer; a new buffer is first backfilled up to the previous refresh time."""
    lines = _read_log_lines(spark, source)
    buffer = RecordBuffer(spark, target or generate_temp_path(spark, "record_buffer"))
    now = report_time(now)
    buffer.fill(lines, before=now - REFRESH_INTERVAL)
    return buffer.refresh(lines, now)


def run_debug_dump(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Dump the monitor's intermediate tables, read them back and return their row counts."""
    metrics = build_session_series(read_input(spark, source, "metric_samples"))
    output_dir = target or generate_temp_path(spark, "dumps")
    return count_rows(
        dump.dump_intermediates(
            _read_log_lines(spark, source), metrics, output_dir, report_time(now)
        ),
        "dataset",
    )


def invocation_summary(
    spark: SparkSession,
    source: str,
    window: TimeWindow = ALL_TIME,
    invocations: Collection[str] = (),
) -> DataFrame:
    """Return the span, duration and completion message of each completed invocation."""
    return summaries.summarize_completed_invocations(
        events.parse_selected_events(
            _read_log_lines(spark, source), window, invocations
        )
    )


def invocation_counters(
    spark: SparkSession,
    source: str,
    window: TimeWindow = ALL_TIME,
    invocations: Collection[str] = (),
) -> DataFrame:
    """Count the passed, failed and skipped finishes of each invocation, and flag whether it completed."""
    return summaries.count_outcomes(
        events.get_run_events(_read_log_lines(spark, source), window, invocations)
    )


def daily_run_activity_approx(
    spark: SparkSession,
    source: str,
    window: TimeWindow = ALL_TIME,
    invocations: Collection[str] = (),
) -> DataFrame:
    """Return approximate distinct counts of active invocations, entities and nodes per day."""
    return summaries.compute_daily_activity(
        events.get_run_events(_read_log_lines(spark, source), window, invocations)
    )
