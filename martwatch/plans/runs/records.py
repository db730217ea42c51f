"""Build run records: fourteen-column rows describing what started and ended in each invocation."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwatch.functions.text import is_selected, coalesce_or_empty
from martwatch.functions.times import ALL_TIME, TimeWindow, rounded_seconds_between
from martwatch.operators.execution import materialize, reuse_shuffle
from martwatch.operators.ordering import (
    RANGE_COLUMN,
    Ordering,
    large_group_predicate,
    sample_for_sizing,
    slice_by_ranges,
    with_previous,
)
from martwatch.operators.rows import union_all
from martwatch.plans.runs.events import (
    CONTAINER_START,
    LOG_ORDER,
    NODE_CODES,
    NODE_START,
    RUN_TOTALS,
    parse_selected_events,
    deduplicate_events,
)

# The columns of a record file, in order.
RECORD_COLUMN_TYPES = {
    "invocation_id": "string",
    "timestamp": "timestamp",
    "entity": "string",
    "model_name": "string",
    "start_time": "timestamp",
    "end_time": "timestamp",
    "duration": "double",
    "status": "string",
    "record_type": "string",
    "message": "string",
    "thread_info": "string",
    "resource_type": "string",
    "materialized": "string",
    "error_message": "string",
}
RECORD_COLUMNS = list(RECORD_COLUMN_TYPES)

NODE_RECORD_TYPES = ("MODEL_START", "MODEL_END", "STATUS")
COMPLETION_RECORD_TYPES = ("EXECUTION_DURATION", "EXECUTION_STATUS")

NODE_KEY = ("invocation_id", "unique_id")
# The hash comes first because numbers sort faster than long ids with a common prefix.
PAIRING_KEY = ("node_key", *NODE_KEY)


def filter_node_events(events: DataFrame) -> DataFrame:
    """Return the start and finish events that have a non-empty node id."""
    return events.filter(F.col("code").isin(*NODE_CODES) & (F.col("unique_id") != ""))


def _pair_node_events(events: DataFrame, ordering: Ordering) -> DataFrame:
    """Pair and deduplicate each node's events in a single pass in log order."""
    is_start = F.col("code") == NODE_START
    # The struct distinguishes a start with an unparseable timestamp from a missing start.
    previous_columns = {
        "last_start": F.when(is_start, F.struct("event_time")),
        "last_event": F.col("event_id"),
    }
    paired = with_previous(filter_node_events(events), ordering, previous_columns)
    use_event_time = is_start | F.isnull("last_start")
    return (
        paired.filter(~F.equal_null("event_id", "last_event"))
        .withColumns(
            {
                "start_time": F.when(use_event_time, F.col("event_time")).otherwise(
                    F.col("last_start.event_time")
                ),
                "end_time": F.when(~is_start, F.col("event_time")),
                "error_message": F.col("detail"),
            }
        )
        .withColumn("duration", rounded_seconds_between("start_time", "end_time"))
        .drop("detail", *previous_columns)
    )


@dataclass(frozen=True)
class RunLog:
    """Deduplicated run `events`, and their node events with timing columns (`timed`).

    A timed event has `start_time`, `end_time`, `duration` and `error_message`. A finish is paired with its
    node's latest preceding start in log order; without one its duration is zero. A start has a null `end_time`.
    The lines are read and parsed once, however many queries use the two DataFrames.
    """

    events: DataFrame
    timed: DataFrame

    @classmethod
    def from_lines(
        cls,
        lines: DataFrame,
        window: TimeWindow = ALL_TIME,
        invocations: Collection[str] = (),
        entities: Collection[str] = (),
    ) -> "RunLog":
        """Build a run log from the raw lines logged in the window. An empty selection means no filter."""
        events = parse_selected_events(lines, window, invocations)
        entity_filter = is_selected("entity", entities) | ~F.col("code").isin(
            *NODE_CODES
        )
        return cls.from_events(
            materialize(events.filter(entity_filter).drop("log_stream"))
        )

    @classmethod
    def from_events(cls, events: DataFrame) -> "RunLog":
        """Build a run log from stored or materialized events."""
        is_hot_key = large_group_predicate(sample_for_sizing(events), ["node_key"])
        if is_hot_key is None:
            # Reuse one shuffle for deduplication, pairing and classification.
            events = reuse_shuffle(
                events.repartition("node_key"), clustered_by=["node_key"]
            )
            return cls(
                events.distinct(),
                _pair_node_events(events, Ordering(PAIRING_KEY, LOG_ORDER, None)),
            )
        # Handle skew: retries or duplicate deliveries have left a node with too many events for one task.
        sliced = slice_by_ranges(
            deduplicate_events(events.filter(is_hot_key)),
            events.filter(~is_hot_key),
            PAIRING_KEY,
            LOG_ORDER,
        )
        return cls(events.distinct(), _pair_node_events(*sliced).drop(RANGE_COLUMN))

    def closings(self) -> DataFrame:
        """Return the run totals events, which mark an invocation as completed."""
        return self.events.filter(F.col("code") == RUN_TOTALS)

    def finishes(self) -> DataFrame:
        """Return each finish event with its start time, duration, status and error message."""
        finishes = self.timed.filter(F.col("code") != NODE_START)
        return finishes.select(
            "event_id",
            *NODE_KEY,
            "start_time",
            "end_time",
            "duration",
            "status",
            "error_message",
        )

    def records(self) -> DataFrame:
        """Return all records, with the `logged_at` and `event_id` of the source event as trailing columns."""
        spans = compute_invocation_spans(self.events)
        return union_all(
            [
                build_node_records(self.timed),
                build_config_and_status_records(self.events),
                build_duration_records(spans),
            ]
        )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge partial `compute_invocation_spans` results into one row per invocation. Duplicates have no effect."""
    return spans.groupBy("invocation_id").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.min("first_logged").alias("first_logged"),
        F.max("last_logged").alias("last_logged"),
        F.bool_or("completed").alias("completed"),
    )


def compute_invocation_spans(events: DataFrame) -> DataFrame:
    """Compute each invocation's event time range, log time range and `completed` flag."""
    return merge_spans(
        events.filter(F.col("code") != CONTAINER_START).selectExpr(
            "invocation_id",
            "event_time AS start_time",
            "event_time AS end_time",
            "logged_at AS first_logged",
            "logged_at AS last_logged",
            f"code = '{RUN_TOTALS}' AS completed",
        )
    )


def _as_records(df: DataFrame) -> DataFrame:
    """Select the record and log position columns. Missing columns are empty for strings and null otherwise."""
    existing_columns = set(df.columns)

    def build_select_expr(name: str, data_type: str) -> str:
        if name in existing_columns:
            return name
        return (
            f"'' AS {name}"
            if data_type == "string"
            else f"CAST(NULL AS {data_type}) AS {name}"
        )

    column_types = {
        **RECORD_COLUMN_TYPES,
        "logged_at": "timestamp",
        "event_id": "bigint",
    }
    return df.selectExpr(
        *(
            build_select_expr(name, data_type)
            for name, data_type in column_types.items()
        )
    )


def build_node_records(timed_events: DataFrame) -> DataFrame:
    """Build a MODEL_START record for each start, and MODEL_END and STATUS records for each finish."""
    record_type_sql = f"explode(if(code = '{NODE_START}', array('MODEL_START'), array('MODEL_END', 'STATUS')))"
    prefix_sql = """CASE record_type WHEN 'MODEL_START' THEN 'Starting ' WHEN 'MODEL_END' THEN 'Completed '
              ELSE upper(status) || ' - ' END"""
    records = timed_events.withColumn(
        "record_type", F.expr(record_type_sql)
    ).withColumns(
        {
            "message": F.concat(F.expr(prefix_sql), "model_name"),
            "status": coalesce_or_empty("status"),
        }
    )
    return _as_records(
        records.withColumnsRenamed(
            {"event_time": "timestamp", "thread_name": "thread_info"}
        )
    )


def _build_run_level_records(df: DataFrame, record_type: Column) -> DataFrame:
    return _as_records(
        df.withColumns(
            {
                "record_type": record_type,
                "status": record_type,
                "thread_info": F.lit("MainThread"),
            }
        )
    )


def build_config_and_status_records(events: DataFrame) -> DataFrame:
    """Build a RUN_CONFIG record per container start and an EXECUTION_STATUS record per run totals event."""
    run_level_events = events.filter(
        F.col("code").isin(CONTAINER_START, RUN_TOTALS)
    ).selectExpr(
        *LOG_ORDER,
        "code",
        "invocation_id",
        "event_time AS timestamp",
        "detail AS message",
    )
    return _build_run_level_records(
        run_level_events,
        F.when(F.col("code") == RUN_TOTALS, "EXECUTION_STATUS").otherwise("RUN_CONFIG"),
    )


def build_duration_records(spans: DataFrame) -> DataFrame:
    """Build an EXECUTION_DURATION record for each completed invocation from `compute_invocation_spans`."""
    duration = rounded_seconds_between("start_time", "end_time")
    # Cast to decimal because a double may be formatted in scientific notation.
    duration_text = F.regexp_replace(
        duration.cast("decimal(20,2)").cast("string"), r"0\z", ""
    )
    durations = spans.filter("completed").select(
        "invocation_id",
        F.col("start_time").alias("timestamp"),
        "start_time",
        "end_time",
        duration.alias("duration"),
        F.format_string(
            "Total execution time: %ss", coalesce_or_empty(duration_text)
        ).alias("message"),
    )
    return _build_run_level_records(durations, F.lit("EXECUTION_DURATION"))


def model_records(records: DataFrame, include_tests: bool = False) -> DataFrame:
    """Return the start, end and status records of named models, optionally including data tests."""
    node_records = records.filter(
        F.col("record_type").isin(*NODE_RECORD_TYPES) & (F.col("model_name") != "")
    )
    return (
        node_records
        if include_tests
        else node_records.filter(~F.col("resource_type").eqNullSafe("test"))
    )


def filter_data_test_records(records: DataFrame) -> DataFrame:
    """Return the start, end and status records of named data tests."""
    return model_records(records, include_tests=True).filter("resource_type = 'test'")
