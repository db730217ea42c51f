"""Incrementally update events, records and statuses from late or out-of-order log lines.

Past events are stored in a table rather than in executor memory, in files sorted by invocation and node.
Each batch reads only the pages that contain its own nodes, and recomputes only those nodes. Every step
is idempotent, so replaying a batch after a restart is safe.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwatch.functions.times import as_utc, timestamp_literal, period_number, utc_date
from martwatch.operators.execution import materialize, run_concurrently
from martwatch.operators.joins import adaptive_join, filter_by_keys
from martwatch.operators.rows import union_all
from martwatch.plans.runs import records, status
from martwatch.plans.runs.events import RUN_TOTALS, get_run_events
from martwatch.sources.table import KeyedTable, Table

# Identifies a record across batches; the duration record of an invocation has no event id.
RECORD_KEY = ("invocation_id", "event_id", "record_type")

# Once any record is older than the threshold, the buffer is trimmed to the retention period.
BUFFER_TRIM_THRESHOLD = timedelta(minutes=30)
BUFFER_RETENTION = timedelta(minutes=15)


class EventTable:
    """Deduplicated run events, partitioned by the UTC date of `logged_at` and sorted by its minute."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(
            spark, path, partition_by=["log_date"], sort_by=["log_minute", "event_id"]
        )

    def read(self) -> DataFrame:
        """Return all stored events."""
        return self.table.read().drop("log_date", "log_minute")

    def add(self, events: DataFrame, **progress: Any) -> None:
        """Append the `events` not yet stored. The input must be distinct; only each event's minute is checked."""
        layout_columns = {
            "log_date": utc_date("logged_at"),
            "log_minute": period_number("logged_at", timedelta(minutes=1)),
        }
        events = events.withColumns(layout_columns)
        if self.table.exists():
            stored = filter_by_keys(
                self.table.read(), events.select(*layout_columns, "event_id")
            )
            events = events.join(stored, "event_id", "left_anti")
        self.table.append(events.hint("rebalance", "log_date"), **progress)


@dataclass(frozen=True)
class EventBatch:
    """Incoming `events`, the full `spans` of their invocations, and the full `log` of the affected nodes."""

    events: DataFrame
    spans: DataFrame
    log: records.RunLog

    def changed_records(self) -> DataFrame:
        """Return the current version of every record that the batch adds or may have updated."""
        config_and_status = records.build_config_and_status_records(self.events)
        durations = records.build_duration_records(self.spans)
        return union_all(
            [records.build_node_records(self.log.timed), config_and_status, durations]
        )

    def changed_statuses(self, now: datetime) -> DataFrame:
        """Return the status of every affected node."""
        return status.classify_events(
            self.log.timed, self.spans.filter("completed"), now
        )


class EventArchive:
    """Persistent state from previous batches: their events and the span of each invocation."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._events = Table(
            spark, f"{folder}/events", sort_by=["invocation_id", "node_key"]
        )
        self._spans = KeyedTable(
            spark,
            f"{folder}/invocations",
            records.merge_spans,
            sort_by=["invocation_id"],
        )

    def absorb(self, lines: DataFrame, with_closed_nodes: bool = False) -> EventBatch:
        """Store the events parsed from `lines`, and return them with the history of the affected nodes.

        With `with_closed_nodes`, all nodes of the invocations completed by this batch also count as affected.
        """
        new_events = all_events = events = materialize(
            get_run_events(lines).drop("log_stream")
        )
        spans = records.compute_invocation_spans(events)
        if self._spans.exists():
            stored_spans = materialize(
                self._spans.lookup(events.select("invocation_id"))
            )
            prior_events = materialize(
                self._earlier_events(events, stored_spans, with_closed_nodes)
            )
            new_events, all_events = events.join(
                prior_events, "event_id", "left_anti"
            ), events.unionByName(prior_events)
            spans = records.merge_spans(spans.unionByName(stored_spans))
        self._events.create(events.schema)
        write_tasks = [
            lambda: self._events.append(records.filter_node_events(new_events)),
            lambda: self._spans.upsert(spans),
        ]
        run_concurrently(self._spark, write_tasks)
        return EventBatch(events, spans, records.RunLog.from_events(all_events))

    def _earlier_events(
        self, events: DataFrame, stored_spans: DataFrame, with_closed_nodes: bool
    ) -> DataFrame:
        """Look up the stored events of the affected nodes. Only invocations in `stored_spans` have a history."""
        matched_events = adaptive_join(
            events, stored_spans, ["invocation_id"], "left_semi"
        )
        stored_events = self._events.read()
        key_dfs = [
            records.filter_node_events(matched_events).select(
                "invocation_id", "node_key"
            )
        ]
        if with_closed_nodes:
            key_dfs.append(
                matched_events.filter(F.col("code") == RUN_TOTALS).select(
                    "invocation_id"
                )
            )
        return union_all(filter_by_keys(stored_events, key_df) for key_df in key_dfs)


def trim_records(buffered: DataFrame, now: datetime) -> DataFrame:
    """Trim to the retention period if any record is older than the threshold. Records without a start are kept."""
    start = F.col("start_time")
    if buffered.filter(
        start < timestamp_literal(now - BUFFER_TRIM_THRESHOLD)
    ).isEmpty():
        return buffered
    return buffered.filter(
        start.isNull() | (start >= timestamp_literal(now - BUFFER_RETENTION))
    )


class RecordBuffer:
    """The live monitor's persistent buffer of recent run records."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = Table(spark, f"{folder}/buffer")
        self._archive = EventArchive(spark, folder)

    def read(self) -> DataFrame:
        """Return the distinct buffered records."""
        return self.table.read().select(records.RECORD_COLUMNS).distinct()

    def merge(self, lines: DataFrame, now: datetime, **progress: Any) -> None:
        """Upsert the records derived from `lines`, then trim the buffer as of `now`."""
        merged = changed = materialize(self._archive.absorb(lines).changed_records())
        if self.table.exists():
            stored = self.table.read()
            join_condition = [
                stored[column].eqNullSafe(changed[column]) for column in RECORD_KEY
            ]
            merged = stored.join(changed, join_condition, "left_anti").unionByName(
                changed
            )
        self.table.replace(trim_records(merged, now), **progress)

    def fill(self, lines: DataFrame, before: datetime) -> None:
        """Backfill the buffer from all lines ingested earlier than `before`, unless it already exists."""
        if not self.table.exists():
            batch = self._archive.absorb(
                lines.filter(F.col("ingested_at") < timestamp_literal(before))
            )
            self.table.replace(batch.changed_records(), fetched_to=before.isoformat())

    def refresh(self, lines: DataFrame, now: datetime) -> DataFrame:
        """Merge in the lines ingested since the last fetch, and return the buffer."""
        watermark = self.table.progress("fetched_to")
        if watermark:
            # The bound is inclusive because more lines with that timestamp may have arrived since.
            lines = lines.filter(
                F.col("ingested_at")
                >= timestamp_literal(datetime.fromisoformat(watermark))
            )
        max_ingested_micros = lines.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
        if max_ingested_micros is not None:
            # A future timestamp must not advance the watermark past lines that have yet to arrive.
            watermark = min(
                datetime.fromtimestamp(0, UTC)
                + timedelta(microseconds=max_ingested_micros),
                as_utc(now),
            ).isoformat()
        self.merge(lines, now, fetched_to=watermark)
        return self.read()
