"""Streaming jobs that process log lines."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwatch.operators.execution import materialize
from martwatch.operators.rows import latest_rows
from martwatch.plans.defaults import report_time
from martwatch.plans.runs import status
from martwatch.plans.runs.events import (
    EVENT_PAYLOAD_COLUMNS,
    LOG_ORDER,
    RUN_TOTALS,
    parse_events,
    contains_any,
    get_run_events,
)
from martwatch.plans.runs.incremental import (
    RECORD_KEY,
    EventArchive,
    EventTable,
    RecordBuffer,
)
from martwatch.plans.runs.records import RECORD_COLUMNS
from martwatch.plans.runs.summaries import first_closings
from martwatch.sources.table import KeyedTable
from martwatch.streaming.job import StreamJob

Clock = Callable[[], datetime]


class EventIngest(StreamJob):
    """Appends each run event to a table exactly once, even with duplicate or late delivery."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._events = EventTable(spark, f"{folder}/events")
        super().__init__(folder, self._events.table)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._events.add(materialize(get_run_events(batch)), batch_id=batch_id)

    def read(self) -> DataFrame:
        return self._events.read().drop(*EVENT_PAYLOAD_COLUMNS)


class LiveRecords(StreamJob):
    """Incrementally updates run records, recomputing those affected by late events."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        keep_latest = partial(latest_rows, by=RECORD_KEY, order=["batch_id"])
        super().__init__(folder, KeyedTable(spark, f"{folder}/records", keep_latest))
        self._archive = EventArchive(spark, folder)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates = self._archive.absorb(batch).changed_records()
        self.table.upsert(
            updates.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
            batch_id=batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(RECORD_COLUMNS)


class LiveModelStatus(StreamJob):
    """Maintains the current status of each model.

    Statuses are updated as log lines arrive. No line signals staleness, so it is re-evaluated at read time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, clock: Clock = report_time
    ) -> None:
        keep_latest = partial(latest_rows, by=status.MODEL_RUN_KEY, order=["batch_id"])
        super().__init__(folder, KeyedTable(spark, f"{folder}/statuses", keep_latest))
        self._archive = EventArchive(spark, folder)
        self._clock = clock

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        ingested_batch = self._archive.absorb(batch, with_closed_nodes=True)
        updates = ingested_batch.changed_statuses(self._clock()).filter("NOT is_test")
        self.table.upsert(
            updates.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
            batch_id=batch_id,
        )

    def read(self) -> DataFrame:
        return status.filter_models(
            self.table.read().withColumn(
                "final_status", status.final_status(self._clock())
            )
        )


class CompletionTracker(StreamJob):
    """Records the timestamp and message of each invocation's first run totals event."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            folder, KeyedTable(spark, f"{folder}/completions", first_closings)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        events = parse_events(batch.filter(contains_any(RUN_TOTALS, "\\u00")))
        completions = first_closings(
            events.select("invocation_id", "code", *LOG_ORDER, "detail")
        )
        self.table.upsert(completions, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "invocation_id", "logged_at AS completed_at", "detail AS status_message"
        )


class LiveBuffer(StreamJob):
    """Maintains the monitor's rolling buffer of recent records, trimming it after each micro-batch."""

    def __init__(
        self, spark: SparkSession, folder: str, clock: Clock = report_time
    ) -> None:
        self._buffer = RecordBuffer(spark, folder)
        self._clock = clock
        super().__init__(folder, self._buffer.table)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._buffer.merge(batch, self._clock(), batch_id=batch_id)

    def read(self) -> DataFrame:
        return self._buffer.read()
