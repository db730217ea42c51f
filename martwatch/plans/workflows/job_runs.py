"""Batch job runs: history, statistics and estimated cost."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwatch.functions.text import matches_glob, coalesce_or_empty
from martwatch.functions.times import TimeWindow, parse_instant, utc_date
from martwatch.operators.execution import materialize
from martwatch.operators.statistics import count_values, describe
from martwatch.plans.pricing import USD_PER_DPU_HOUR
from martwatch.sources.text_files import write_csv_tables

log = logging.getLogger(__name__)

# Statuses reported by the batch service, and the subset that counts as an error.
STATUSES = ("SUCCEEDED", "FAILED", "TIMEOUT", "RUNNING", "STOPPED")
ERROR_STATUSES = ("FAILED", "TIMEOUT")


def history(raw_runs: DataFrame) -> DataFrame:
    """Return one row per run with a valid start time, including UTC times, billed DPUs and estimated USD cost."""
    runs = raw_runs.select(
        "job_run_id",
        "job_name",
        coalesce_or_empty("job_run_state").alias("status"),
        parse_instant(F.col("started_on")).alias("start_time"),
        parse_instant(F.col("completed_on")).alias("completion_time"),
        F.coalesce("execution_time", F.lit(0.0)).alias("execution_time_sec"),
        F.coalesce("max_capacity", "number_of_workers", F.lit(0.0)).alias("dpu_count"),
        coalesce_or_empty("error_message").alias("error_message"),
    )
    cost = F.col("dpu_count") * F.col("execution_time_sec") / 3600 * USD_PER_DPU_HOUR
    return runs.filter(F.isnotnull("start_time")).withColumn("cost", cost)


def get_skipped_runs(raw_runs: DataFrame) -> DataFrame:
    """Return the raw runs that `history` drops because their start time cannot be parsed."""
    return raw_runs.filter(parse_instant(F.col("started_on")).isNull())


def report_skipped_runs(raw_runs: DataFrame) -> None:
    """Log a warning if `get_skipped_runs` returns any rows."""
    skipped_count, example_run_id = (
        get_skipped_runs(raw_runs).agg(F.count("*"), F.min("job_run_id")).first()
    )
    if skipped_count:
        log.warning(
            "skipped %d job runs with an unreadable start, such as %s",
            skipped_count,
            example_run_id,
        )


def sort_newest_first(runs: DataFrame) -> DataFrame:
    """Sort runs by start time, descending."""
    return runs.orderBy(F.desc("start_time"), "job_run_id")


def filter_failed_job_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that failed or timed out."""
    return runs.filter(F.col("status").isin(*ERROR_STATUSES))


def compute_daily_cost(runs: DataFrame) -> DataFrame:
    """Aggregate run count, failure count, cost and failed-run cost per job and UTC day."""
    is_failed = F.col("status").isin(*ERROR_STATUSES)
    return runs.groupBy("job_name", utc_date("start_time").alias("run_date")).agg(
        F.count("*").alias("runs"),
        F.count_if(is_failed).alias("failures"),
        F.sum("cost").alias("total_cost"),
        F.avg("cost").alias("average_cost"),
        F.sum(F.when(is_failed, F.col("cost")).otherwise(0.0)).alias("failed_cost"),
    )


@dataclass(frozen=True)
class JobRunMonitor:
    """Monitoring views over the batch job runs in `selected`."""

    selected: DataFrame

    def runs(self) -> DataFrame:
        """Return the runs, newest first."""
        return sort_newest_first(self.selected)

    def failures(self) -> DataFrame:
        """Return the failed runs, newest first."""
        return sort_newest_first(filter_failed_job_runs(self.selected))

    def totals(self) -> DataFrame:
        """Return one summary row with status counts, statistics over positive durations, and cost."""
        duration_stats = describe(
            self.selected.filter("execution_time_sec > 0"), [], "execution_time_sec"
        ).selectExpr(
            "struct(min AS min_s, max AS max_s, mean AS avg_s, median AS median_s)"
        )
        status_columns = {status.lower(): status for status in STATUSES}
        totals = self.selected.agg(
            F.count("*").alias("total"),
            *count_values("status", status_columns),
            F.coalesce(F.sum("cost"), F.lit(0.0)).alias("total_cost"),
            F.coalesce(F.avg("cost"), F.lit(0.0)).alias("average_cost"),
        )
        return totals.withColumn("durations", duration_stats.scalar()).select(
            "total", *status_columns, "durations.*", "total_cost", "average_cost"
        )

    def export(self, folder: str) -> "JobRunMonitor":
        """Materialize the runs once, write every view as CSV and return a monitor over that snapshot."""
        snapshot = JobRunMonitor(materialize(self.selected))
        write_csv_tables(
            folder,
            runs=snapshot.runs(),
            failures=snapshot.failures(),
            totals=snapshot.totals(),
        )
        return snapshot


def monitor_job_runs(
    raw_runs: DataFrame, pattern: str, window: TimeWindow
) -> JobRunMonitor:
    """Build a monitor for runs that started within `window` and whose job name matches the glob `pattern`."""
    return JobRunMonitor(
        history(raw_runs).filter(
            matches_glob("job_name", pattern) & window.contains("start_time")
        )
    )
