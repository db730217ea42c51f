"""Summarize run events and classified model runs for the monitor."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwatch.functions.text import (
    is_selected,
    coalesce_or_empty,
    concat_sorted_distinct,
)
from martwatch.functions.times import (
    timestamp_literal,
    rounded_seconds_between,
    seconds_between,
    utc_date,
    format_utc_timestamp,
)
from martwatch.operators.execution import materialize
from martwatch.operators.joins import adaptive_join, with_group_size
from martwatch.operators.ordering import (
    slice_large_groups,
    with_row_number,
    with_previous,
)
from martwatch.operators.rows import top_n_per_group
from martwatch.operators.statistics import count_values
from martwatch.plans.runs.events import CONTAINER_START, LOG_ORDER, RUN_TOTALS
from martwatch.plans.runs.records import filter_node_events
from martwatch.plans.runs.status import MODEL_RUN_KEY

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14


def first_closings(events: DataFrame) -> DataFrame:
    """Return each invocation's first run totals event in log order."""
    return top_n_per_group(
        events.filter(F.col("code") == RUN_TOTALS), ["invocation_id"], LOG_ORDER, 1
    ).drop("position")


def summarize_completed_invocations(events: DataFrame) -> DataFrame:
    """Return each completed invocation's span, duration and first completion message. Duplicates have no effect."""
    completion = F.when(F.col("code") == RUN_TOTALS, F.struct(*LOG_ORDER, "detail"))
    start = F.min("event_time")
    end = F.max("event_time")
    invocations = events.groupBy("invocation_id").agg(
        start.alias("start_time"),
        end.alias("end_time"),
        rounded_seconds_between(start, end).alias("total_duration_s"),
        F.min(completion)["detail"].alias("status_message"),
    )
    return invocations.filter(F.isnotnull("status_message"))


def summarize_invocations_from_records(
    records: DataFrame, order: Sequence[str] = LOG_ORDER, scope: Sequence[str] = ()
) -> DataFrame:
    """Like `summarize_completed_invocations`, but return one row per duration record; a missing message is N/A."""
    invocation_key = [*scope, "invocation_id"]
    messages = (
        records.filter("record_type = 'EXECUTION_STATUS'")
        .groupBy(*invocation_key)
        .agg(F.min_by(coalesce_or_empty("message"), F.struct(*order)).alias("closing"))
    )
    return adaptive_join(
        records.filter("record_type = 'EXECUTION_DURATION'"), messages, invocation_key
    ).selectExpr(
        *invocation_key,
        "start_time",
        "end_time",
        "duration AS total_duration_s",
        "coalesce(closing, 'N/A') AS status_message",
    )


def count_outcomes(events: DataFrame) -> DataFrame:
    """Count each invocation's passed, failed and skipped finishes, including retries, and flag whether it completed."""
    outcomes = events.filter(F.col("code") != CONTAINER_START).withColumn(
        "outcome", F.when(F.col("unique_id") != "", F.col("status"))
    )
    return outcomes.groupBy("invocation_id").agg(
        *count_values(
            "outcome", {"passed": "OK", "failed": "error", "skipped": "skipped"}
        ),
        F.bool_or(F.col("code") == RUN_TOTALS).alias("completed"),
    )


def compute_daily_activity(events: DataFrame) -> DataFrame:
    """Count node events exactly, and distinct invocations, entities and nodes approximately, per UTC day."""

    def estimate_distinct(column: str) -> Column:
        # Hash first, because the sketch would otherwise ignore empty strings.
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(column), SKETCH_BITS))

    return (
        filter_node_events(events)
        .groupBy(utc_date("logged_at").alias("log_date"))
        .agg(
            F.count("*").alias("event_count"),
            estimate_distinct("invocation_id").alias("invocations"),
            estimate_distinct("entity").alias("entities"),
            estimate_distinct("unique_id").alias("nodes"),
        )
    )


def filter_completed_runs(
    runs: DataFrame, invocations: Collection[str] = (), entities: Collection[str] = ()
) -> DataFrame:
    """Return the model runs that are no longer running. An empty selection means no filter."""
    selection_filter = is_selected("invocation_id", invocations) & is_selected(
        "entity", entities
    )
    return runs.filter((F.col("final_status") != "running") & selection_filter)


def count_by_status(runs: DataFrame) -> DataFrame:
    """Count model runs by final status."""
    return runs.groupBy("final_status").agg(F.count("*").alias("models"))


def label_invocations(runs: DataFrame) -> DataFrame:
    """Build a display label for each invocation from its entities, start minute and short id."""
    invocations = runs.groupBy("invocation_id").agg(
        F.min("start_time").alias("started"),
        concat_sorted_distinct("entity").alias("entities"),
    )
    minute = F.coalesce(
        F.substring(format_utc_timestamp("started"), 1, len("yyyy-MM-dd HH:mm")),
        F.lit("\N{EM DASH}"),
    )
    label = F.concat_ws(" | ", "entities", minute, F.substring("invocation_id", 1, 10))
    return invocations.select("invocation_id", "started", label.alias("label"))


def _build_duration_aggregates(duration_column: str) -> list[Column]:
    return [
        F.count(duration_column).alias("runs"),
        F.avg(duration_column).alias("avg_s"),
        F.min(duration_column).alias("min_s"),
        F.max(duration_column).alias("max_s"),
    ]


def compute_wall_clock_by_entity(runs: DataFrame) -> DataFrame:
    """Compute each entity's model count, error count and wall-clock statistics across invocations, slowest first.

    Wall-clock time is first start to last end. Models run in parallel, so summing durations would overstate it.
    """
    runs = materialize(
        runs.select(*MODEL_RUN_KEY, "final_status", "start_time", "end_time")
    )
    counts = runs.groupBy("entity").agg(
        F.count_distinct("model_name").alias("model_count"),
        *count_values("final_status", {"error_count": "error"}),
    )
    wall_clock_stats = (
        runs.groupBy("entity", "invocation_id")
        .agg(seconds_between(F.min("start_time"), F.max("end_time")).alias("seconds"))
        .groupBy("entity")
        .agg(*_build_duration_aggregates("seconds"))
    )
    return counts.join(wall_clock_stats, "entity").orderBy(F.desc("avg_s"), "entity")


def summarize_durations_by_model(runs: DataFrame) -> DataFrame:
    """Return each model's duration statistics and invocation ids for runs that have a duration, slowest first."""
    return (
        runs.filter(F.isnotnull("duration_s"))
        .groupBy("entity", "model_name")
        .agg(
            *_build_duration_aggregates("duration_s"),
            concat_sorted_distinct("invocation_id").alias("invocation_ids"),
        )
        .orderBy(F.desc("avg_s"), "entity", "model_name")
    )


def find_flaky_models(runs: DataFrame) -> DataFrame:
    """Find models whose status `flips` between OK and error at least twice in start order, most flips first.

    A single transition, whether a regression or a fix, isn't flaky. Runs without a start time are ignored.
    """
    model_key = ["entity", "model_name"]
    order = ["start_time", "invocation_id"]
    finished_runs = runs.filter(
        "final_status IN ('OK', 'error') AND start_time IS NOT NULL"
    )
    finished_runs = materialize(
        finished_runs.select(*model_key, *order, "final_status")
    )
    status = F.col("final_status")
    return (
        with_previous(
            *slice_large_groups(finished_runs, model_key, order), {"previous": status}
        )
        .groupBy(*model_key)
        .agg(
            F.count("*").alias("runs"),
            F.count_if(status == "error").alias("failures"),
            F.count_if(status != F.col("previous")).alias("flips"),
            F.max_by(status, F.struct(*order)).alias("last_status"),
        )
        .filter("flips >= 2")
        .orderBy(F.desc("flips"), *model_key)
    )


def build_timeline(runs: DataFrame, now: datetime) -> DataFrame:
    """Return one span and its worst status per invocation and entity. Open-ended spans are measured up to `now`."""
    status = F.col("final_status")
    worst_status = (
        F.when(F.bool_or(status == "error"), "error")
        .when(F.bool_or(status == "running"), "running")
        .when(F.bool_and(status.isin("OK", "skipped")), "OK")
        .otherwise("unknown")
    )
    spans = (
        runs.filter(F.isnotnull("start_time"))
        .groupBy("invocation_id", "entity")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            worst_status.alias("final_status"),
            F.count("*").alias("model_count"),
            F.count_if(status == "error").alias("error_count"),
        )
    )
    return spans.withColumn(
        "duration_s",
        seconds_between("start_time", F.coalesce("end_time", timestamp_literal(now))),
    )


def with_error_message(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Add `error_message`: for a failed run, the last error logged for its invocation and model name."""
    join_keys = ["invocation_id", "model_name"]
    errors = (
        filter_node_events(events)
        .filter("detail != ''")
        .groupBy(*join_keys)
        .agg(F.max_by("detail", F.struct(*LOG_ORDER)).alias("detail"))
    )
    message = coalesce_or_empty(
        F.when(F.col("final_status") == "error", F.col("detail"))
    )
    return runs.join(errors, join_keys, "left").select(
        *runs.columns, message.alias("error_message")
    )


def failures(runs: DataFrame) -> DataFrame:
    """Return the failed model runs from the output of `with_error_message`."""
    return runs.filter("final_status = 'error'").select(
        *MODEL_RUN_KEY, "start_time", "thread", "error_message"
    )


def rank_by_duration(runs: DataFrame) -> DataFrame:
    """Add each run's `position` within its entity, slowest first, and `wall_clock_s` per invocation and entity."""
    group_keys = ["invocation_id", "entity"]
    wall_clock_times = runs.groupBy(*group_keys).agg(
        seconds_between(F.min("start_time"), F.max("end_time")).alias("wall_clock_s")
    )
    order = [F.desc_nulls_last("duration_s"), "invocation_id", "model_name"]
    ranked = with_row_number(*slice_large_groups(runs, ["entity"], order))
    return adaptive_join(ranked, wall_clock_times, group_keys).select(
        *runs.columns, "position", "wall_clock_s"
    )


def get_running_models(runs: DataFrame, now: datetime) -> DataFrame:
    """Return the running models, with their elapsed seconds and the number of running models in their entity."""
    elapsed = F.coalesce(
        seconds_between("start_time", timestamp_literal(now)), F.lit(0.0)
    )
    running = materialize(
        runs.filter("final_status = 'running'").select(
            *MODEL_RUN_KEY, "start_time", "thread"
        )
    )
    return with_group_size(
        running.withColumn("elapsed_s", elapsed), ["entity"], "running_in_entity"
    )
