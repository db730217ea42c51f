"""Inactivity alerts for builds that stop logging before they complete.

The job stores one row per invocation with its first and last log timestamps and a completion flag.
Late lines are never dropped, so the result doesn't depend on micro-batch boundaries.
Inactivity produces no log lines, so it is evaluated against the clock at read time.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwatch.functions.times import timestamp_literal
from martwatch.plans.defaults import report_time
from martwatch.plans.runs.events import RUN_TOTALS, parse_lines
from martwatch.plans.runs.status import STALE_AFTER
from martwatch.sources.table import KeyedTable
from martwatch.streaming.job import StreamJob


def _merge_activity(rows: DataFrame) -> DataFrame:
    return rows.groupBy("invocation_id").agg(
        F.min("active_from").alias("active_from"),
        F.max("last_heard").alias("last_heard"),
        F.bool_or("completed").alias("completed"),
    )


def summarize_activity(lines: DataFrame) -> DataFrame:
    """Return each invocation's first and last timestamps across all log lines, and whether it logged run totals."""
    parsed = parse_lines(
        lines, "invocation_id", schema="info struct<code string, invocation_id string>"
    )
    return _merge_activity(
        parsed.filter("info.invocation_id != ''").selectExpr(
            "info.invocation_id",
            "logged_at AS active_from",
            "logged_at AS last_heard",
            f"info.code <=> '{RUN_TOTALS}' AS completed",
        )
    )


class InactivityAlerts(StreamJob):
    """Reports incomplete invocations that have been inactive for over 30 minutes. Any new line clears the alert."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        clock: Callable[[], datetime] = report_time,
    ) -> None:
        super().__init__(
            folder, KeyedTable(spark, f"{folder}/activity", _merge_activity)
        )
        self._clock = clock

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(summarize_activity(batch), batch_id=batch_id)

    def read(self) -> DataFrame:
        is_inactive = F.col("last_heard") < timestamp_literal(
            self._clock() - STALE_AFTER
        )
        return (
            self.table.read()
            .filter(is_inactive & ~F.col("completed"))
            .drop("completed")
        )
