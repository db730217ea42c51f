"""Derive the final status of every model and data test in an invocation."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwatch.functions.times import timestamp_literal
from martwatch.operators.joins import adaptive_join
from martwatch.plans.runs.events import LOG_ORDER
from martwatch.plans.runs.records import COMPLETION_RECORD_TYPES, RunLog, model_records

# A node with no outcome this long after its start is no longer considered running.
STALE_AFTER = timedelta(minutes=30)

MODEL_RUN_KEY = ("invocation_id", "entity", "model_name")
STATUS_COLUMNS = [
    *MODEL_RUN_KEY,
    "final_status",
    "start_time",
    "end_time",
    "duration_s",
    "thread",
]


def final_status(now: datetime) -> Column:
    """Return a node's `outcome`, defaulting to "running", or "unknown" if stale or its invocation is `completed`."""
    is_abandoned = F.col("completed") | (
        F.col("start_time") < timestamp_literal(now - STALE_AFTER)
    )
    return F.coalesce("outcome", F.when(is_abandoned, "unknown").otherwise("running"))


def _classify(
    node_events: DataFrame,
    completions: DataFrame,
    order: Sequence[str],
    scope: Sequence[str],
    now: datetime,
    clustered_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate events, each with a nullable `outcome` and an `ended` flag, into one status row per node."""
    invocation_key = [*scope, "invocation_id"]
    sort_key = F.struct(*order)
    has_ended = F.bool_or("ended")
    last_outcome = F.max_by("outcome", F.when(F.isnotnull("outcome"), sort_key))
    node_events = node_events.withColumn(
        "is_test", F.col("resource_type").eqNullSafe("test")
    )
    nodes = node_events.groupBy(*clustered_by, *scope, *MODEL_RUN_KEY, "is_test").agg(
        F.coalesce(last_outcome, F.when(has_ended, "OK")).alias("outcome"),
        F.min("start_time").alias("start_time"),
        F.when(has_ended, F.max("end_time")).alias("end_time"),
        F.when(has_ended, F.max("duration")).alias("duration_s"),
        F.min_by("thread", sort_key).alias("thread"),
    )
    completed = (
        completions.select(*invocation_key)
        .distinct()
        .withColumn("completed", F.lit(True))
    )
    return adaptive_join(nodes, completed, invocation_key).withColumn(
        "final_status", final_status(now)
    )


def classify_events(
    timed_events: DataFrame, completions: DataFrame, now: datetime
) -> DataFrame:
    """Return one status row per node in `timed_events`. `completions` identifies the completed invocations."""
    node_events = timed_events.filter(F.col("model_name") != "").withColumns(
        {
            "outcome": F.col("status"),
            "ended": F.isnotnull("status"),
            "thread": F.col("thread_name"),
        }
    )
    return _classify(
        node_events, completions, LOG_ORDER, (), now, clustered_by=["node_key"]
    )


def classify_records(
    records: DataFrame,
    now: datetime,
    order: Sequence[str] = LOG_ORDER,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Classify nodes like `classify_events`, but from records. Invocation ids are unique only within `scope`.

    Records read back from CSV have no log position; `order` them by `timestamp`.
    """
    record_type = F.col("record_type")
    node_records = (
        model_records(records, include_tests=True)
        .dropna(subset=list(MODEL_RUN_KEY))
        .withColumns(
            {
                "outcome": F.when(record_type == "STATUS", F.col("status")),
                "ended": record_type == "MODEL_END",
                "thread": F.col("thread_info"),
            }
        )
    )
    return _classify(
        node_records,
        records.filter(record_type.isin(*COMPLETION_RECORD_TYPES)),
        order,
        scope,
        now,
    )


def compute_node_statuses(run_log: RunLog, now: datetime) -> DataFrame:
    """Compute every node's status as of `now`, for use with `filter_models` and `filter_data_tests`."""
    return classify_events(run_log.timed, run_log.closings(), now)


def filter_models(statuses: DataFrame) -> DataFrame:
    """Return the statuses of all nodes except data tests."""
    return statuses.filter("NOT is_test").select(STATUS_COLUMNS)


def filter_data_tests(statuses: DataFrame) -> DataFrame:
    """Return the statuses of data tests."""
    return statuses.filter("is_test").select(STATUS_COLUMNS)
