"""Build workflow execution history and statistics from poll records. A BDE is a business data entity."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwatch.functions.text import (
    first_non_empty,
    is_selected,
    substring_after_last,
    matches_glob,
    coalesce_or_empty,
)
from martwatch.functions.times import (
    ALL_TIME,
    TimeWindow,
    timestamp_literal,
    parse_instant,
    seconds_between,
)
from martwatch.operators.execution import materialize, reuse_shuffle
from martwatch.operators.joins import adaptive_join, with_group_size
from martwatch.operators.ordering import slice_large_groups, with_row_number
from martwatch.operators.rows import latest_rows
from martwatch.operators.statistics import count_values, describe
from martwatch.sources.text_files import write_csv_tables

# Statuses reported by the workflow service, and the subset treated as errors.
STATUSES = ("RUNNING", "SUCCEEDED", "FAILED", "TIMED_OUT", "ABORTED")
ERROR_STATUSES = ("FAILED", "TIMED_OUT")

# Capture the environment from a state machine name and the BDE from an execution name.
MACHINE_NAME_PATTERN = r"(?s)^(?:raw-to-base|base-to-prepared)-(.*)-eu-west-1\z"
EXECUTION_NAME_PATTERN = (
    r"(?s)^(.+)_[0-9]+_[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
)

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def latest_polls(polls: DataFrame) -> DataFrame:
    """Return the latest poll record for each execution."""
    return latest_rows(polls, ["execution_arn"], ["fetched_at", "record_id"])


def normalize_executions(polls: DataFrame) -> DataFrame:
    """Derive UTC timestamps, environment and duration, dropping records without a parseable start date."""
    with_timestamps = polls.withColumns(
        {
            "start_time": parse_instant(F.col("start_date")),
            "stop_time": parse_instant(F.col("stop_date")),
        }
    )
    is_failed = F.col("status").isin(*ERROR_STATUSES)
    return with_timestamps.filter(F.isnotnull("start_time")).select(
        "state_machine_arn",
        F.regexp_extract(
            substring_after_last("state_machine_arn", ":"), MACHINE_NAME_PATTERN, 1
        ).alias("environment"),
        "execution_arn",
        F.col("name").alias("execution_name"),
        "status",
        "start_time",
        "stop_time",
        seconds_between("start_time", "stop_time").alias("duration_seconds"),
        coalesce_or_empty(F.when(is_failed, F.col("error"))).alias("error_name"),
        coalesce_or_empty(F.when(is_failed, F.col("cause"))).alias("error_cause"),
    )


def build_history(
    polls: DataFrame, machines: Collection[str] = (), window: TimeWindow = ALL_TIME
) -> DataFrame:
    """Return one row per execution started within `window`, for the given state machine ARNs (default: all)."""
    predicate = is_selected("state_machine_arn", machines) & window.contains(
        "start_time"
    )
    return normalize_executions(latest_polls(polls)).filter(predicate)


def bde_name() -> Column:
    """Extract the BDE prefix from `execution_name`, falling back to the full name if the pattern doesn't match."""
    bde_prefix = first_non_empty(
        F.regexp_extract("execution_name", EXECUTION_NAME_PATTERN, 1)
    )
    return F.coalesce(bde_prefix, "execution_name").alias("bde_name")


def filter_failed_executions(executions: DataFrame) -> DataFrame:
    """Return the executions that failed or timed out."""
    return executions.filter(F.col("status").isin(*ERROR_STATUSES))


def count_by_environment_and_status(executions: DataFrame) -> DataFrame:
    """Count executions by environment and status."""
    return executions.groupBy("environment", "status").agg(
        F.count("*").alias("executions")
    )


def compute_status_totals(executions: DataFrame, *by: str) -> DataFrame:
    """Count executions in total and for each status in `STATUSES`, optionally grouped by the `by` columns."""
    counts = count_values("status", {status.lower(): status for status in STATUSES})
    return executions.groupBy(*by).agg(F.count("*").alias("total"), *counts)


def compute_duration_statistics(executions: DataFrame) -> DataFrame:
    """Compute exact statistics of non-null durations per environment."""
    duration_stats = describe(executions, ["environment"], "duration_seconds")
    return duration_stats.toDF(
        "environment", "executions", "min_s", "max_s", "avg_s", "median_s"
    )


def compute_duration_quantiles(executions: DataFrame) -> DataFrame:
    """Approximate the p50, p95 and p99 of non-null durations per environment using a single mergeable sketch."""
    quantiles = F.percentile_approx(
        "duration_seconds", [0.5, 0.95, 0.99], QUANTILE_ACCURACY
    )
    return (
        executions.filter(F.isnotnull("duration_seconds"))
        .groupBy("environment")
        .agg(F.count("*").alias("executions"), quantiles.alias("q"))
        .selectExpr(
            "environment",
            "executions",
            "q[0] AS p50_s",
            "q[1] AS p95_s",
            "q[2] AS p99_s",
        )
    )


def rank_errors_by_frequency(executions: DataFrame) -> DataFrame:
    """Count failed executions per error and rank the errors; `position` 1 is the most frequent."""
    counts = materialize(
        filter_failed_executions(executions)
        .groupBy("error_name")
        .agg(F.count("*").alias("executions"))
    )
    ranked = with_row_number(
        *slice_large_groups(counts, [], [F.desc("executions"), "error_name"])
    )
    return ranked.select("error_name", "executions", "position")


def summarize_performance_by_bde(executions: DataFrame) -> DataFrame:
    """Return each BDE's non-null duration statistics and success percentage over all executions, slowest first."""
    is_successful = (F.col("status") == "SUCCEEDED").alias("succeeded")
    outcomes = materialize(
        executions.select(bde_name(), "duration_seconds", is_successful)
    )
    success_rates = outcomes.groupBy("bde_name").agg(
        (100 * F.count_if("succeeded") / F.count("*")).alias("success_rate")
    )
    duration_stats = describe(outcomes, ["bde_name"], "duration_seconds").toDF(
        "bde_name",
        "execution_count",
        "min_duration",
        "max_duration",
        "avg_duration",
        "median_duration",
    )
    metric_columns = [
        "execution_count",
        "avg_duration",
        "min_duration",
        "max_duration",
        "median_duration",
        "success_rate",
    ]
    return (
        duration_stats.join(success_rates, "bde_name")
        .select("bde_name", *metric_columns)
        .orderBy(F.desc("avg_duration"), "bde_name")
    )


def rank_executions_by_bde(executions: DataFrame) -> DataFrame:
    """Rank executions within each BDE, newest first, keeping only BDEs with at least one non-null duration."""
    with_bde = executions.select(bde_name(), "*")
    bdes_with_duration = (
        with_bde.filter(F.isnotnull("duration_seconds")).select("bde_name").distinct()
    )
    ranked = with_row_number(
        *slice_large_groups(
            with_bde, ["bde_name"], [F.desc("start_time"), "execution_arn"]
        )
    )
    return adaptive_join(ranked, bdes_with_duration, ["bde_name"], "left_semi").select(
        *(
            "bde_name",
            "position",
            "execution_arn",
            "execution_name",
            "environment",
            "status",
        ),
        *("start_time", "stop_time", "duration_seconds"),
    )


def get_running_executions(executions: DataFrame, now: datetime) -> DataFrame:
    """Return running executions with their elapsed seconds and the number of running executions in their BDE."""
    running = executions.filter("status = 'RUNNING'").select(
        "execution_arn",
        "execution_name",
        bde_name(),
        "start_time",
        seconds_between("start_time", timestamp_literal(now)).alias("elapsed_seconds"),
    )
    return with_group_size(reuse_shuffle(running), ["bde_name"], "running_in_bde")


@dataclass(frozen=True)
class ExecutionMonitor:
    """Monitoring reports over the workflow executions in `selected`."""

    selected: DataFrame

    def executions(self) -> DataFrame:
        """Return the executions, newest first."""
        return self.selected.orderBy(F.desc("start_time"), "execution_arn")

    def totals(self) -> DataFrame:
        """Return a single row of execution counts by status."""
        return compute_status_totals(self.selected)

    def statuses(self) -> DataFrame:
        """Return execution counts by environment and status."""
        return count_by_environment_and_status(self.selected)

    def errors(self) -> DataFrame:
        """Return errors ranked by frequency."""
        return rank_errors_by_frequency(self.selected)

    def durations(self) -> DataFrame:
        """Return duration statistics per environment."""
        return compute_duration_statistics(self.selected)

    def export(self, output_dir: str) -> "ExecutionMonitor":
        """Materialize the executions once, write every report as CSV, and return a monitor over that snapshot."""
        snapshot = ExecutionMonitor(materialize(self.selected))
        write_csv_tables(
            output_dir,
            executions=snapshot.executions(),
            totals=snapshot.totals(),
            statuses=snapshot.statuses(),
            errors=snapshot.errors(),
            durations=snapshot.durations(),
        )
        return snapshot

    def drill_down(
        self, output_dir: str, now: datetime, bdes: Collection[str] = ()
    ) -> DataFrame:
        """Return `rank_executions_by_bde` for the given BDEs (default: all).

        Also writes performance, failures and running executions for all BDEs as CSV, from the same snapshot.
        """
        snapshot = materialize(self.selected)
        failures = filter_failed_executions(snapshot).select(bde_name(), "*")
        write_csv_tables(
            output_dir,
            performance=summarize_performance_by_bde(snapshot),
            failures=failures.orderBy(F.desc("start_time"), "execution_arn"),
            running=get_running_executions(snapshot, now).orderBy(
                "bde_name", "start_time", "execution_arn"
            ),
        )
        return rank_executions_by_bde(snapshot.filter(is_selected(bde_name(), bdes)))


def monitor_executions(
    polls: DataFrame,
    pattern: str,
    window: TimeWindow,
    environments: Collection[str] = (),
) -> ExecutionMonitor:
    """Create a monitor for state machines whose name matches `pattern`, in the given environments (default: all)."""
    is_monitored = matches_glob(
        substring_after_last("state_machine_arn", ":"), pattern
    ) & is_selected("environment", environments)
    return ExecutionMonitor(build_history(polls, window=window).filter(is_monitored))
