"""Raw log parsing: extracts run events, error lines and the earliest event lines."""

import operator
from collections.abc import Collection, Iterator
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwatch.functions.documents import parse_json_object
from martwatch.functions.text import (
    first_non_empty,
    is_selected,
    substring_after_last,
    coalesce_or_empty,
)
from martwatch.functions.times import ALL_TIME, TimeWindow, parse_instant, period_number
from martwatch.operators.execution import materialize, repartition_small_scan
from martwatch.operators.ordering import slice_large_groups, with_row_number
from martwatch.operators.rows import latest_rows

# Event codes emitted by the build tool.
NODE_START = "Q011"
NODE_FINISH = "Q012"
TEST_RESULT = "Q007"
RUN_TOTALS = "Z038"
CONTAINER_START = "container_start"

FINISH_CODES = (NODE_FINISH, TEST_RESULT)
NODE_CODES = (NODE_START, *FINISH_CODES)
INVOCATION_CODES = (*NODE_CODES, RUN_TOTALS)

LOG_ORDER = ("logged_at", "event_id")

LINE_SCHEMA = """
    event string,
    info struct<code string, invocation_id string, ts string, thread_name string, level string, msg string>,
    data struct<
        node_info struct<
            unique_id string, node_name string, resource_type string, materialized string, node_status string>,
        run_result struct<message string>, description string, exc string, stat_line string>"""

# Event columns needed only by downstream jobs.
EVENT_PAYLOAD_COLUMNS = ("status", "detail", "node_key")

# Factor by which the scanned log prefix grows when a search for the earliest lines finds too few.
PREFIX_GROWTH_FACTOR = 4


def contains_any(*substrings: str) -> Column:
    """Check whether `message` contains any of the substrings."""
    message = F.col("message")
    return reduce(operator.or_, map(message.contains, substrings))


def parse_lines(
    lines: DataFrame, *substrings: str, schema: str = LINE_SCHEMA
) -> DataFrame:
    """Add the fields of `schema`, all null unless the line is a complete JSON object.

    Parsing is the main cost of every log job, so lines are skipped unless they contain one of the
    `wanted` texts, or a JSON escape that could spell one.
    """
    candidates = lines.filter(contains_any(*substrings, "\\u00"))
    return candidates.select(
        "*", parse_json_object("message", schema).alias("line")
    ).select(*lines.columns, "line.*")


def extract_entity(unique_id: Column) -> Column:
    """Extract a node's entity: the folder for a long ID, or the name without its layer prefix for a short ID."""
    parts = F.split(unique_id, r"\.")
    return (
        F.when(
            F.size(parts) >= 5,
            F.regexp_replace(F.try_element_at(parts, F.lit(-2)), r"_transform\z", ""),
        )
        .when(
            F.size(parts) >= 3,
            F.regexp_replace(
                substring_after_last(unique_id), r"^(stg|int|dim|fact)_", ""
            ),
        )
        .otherwise("")
    )


def normalize_status(node_status: Column) -> Column:
    """Normalize known statuses to OK, error or skipped (case-insensitive), leaving other values unchanged."""
    return (
        F.when(coalesce_or_empty(node_status).rlike(r"(?i)^(success|pass|)\z"), "OK")
        .when(node_status.rlike(r"(?i)^(error|fail)\z"), "error")
        .when(node_status.rlike(r"(?i)^skipped\z"), "skipped")
        .otherwise(node_status)
    )


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse run events from log lines without deduplicating. Supports batch and streaming DataFrames.

    `status` is the outcome of a finish event and null for other events. `detail` is the error message of a
    failed finish event, the summary message of the run totals, or the raw line of a container start.
    `node_key` is a hash shared by all events that must be grouped together to pair them and classify a node.
    """
    is_container_start = F.col("event").eqNullSafe(CONTAINER_START)
    is_invocation_event = F.col("info.code").isin(*INVOCATION_CODES) & (
        F.col("info.invocation_id") != ""
    )
    events = (
        parse_lines(lines, '"Q0', RUN_TOTALS, CONTAINER_START)
        .filter(is_container_start | is_invocation_event)
        .withColumns(
            {
                "code": F.when(is_container_start, CONTAINER_START).otherwise(
                    F.col("info.code")
                ),
                "info": F.when(~is_container_start, F.col("info")),
                "data": F.when(~is_container_start, F.col("data")),
            }
        )
    )
    code = F.col("code")
    raw_timestamp = F.col("info.ts")
    invocation_id = coalesce_or_empty("info.invocation_id")
    unique_id = coalesce_or_empty("data.node_info.unique_id")
    status = F.when(
        code.isin(*FINISH_CODES), normalize_status(F.col("data.node_info.node_status"))
    )
    default_resource_type = F.when(code == TEST_RESULT, "test").when(
        code.isin(NODE_START, NODE_FINISH), "model"
    )
    result_message = F.when(code == NODE_FINISH, F.col("data.run_result.message"))
    detail = (
        F.when(is_container_start, F.col("message"))
        .when(code == RUN_TOTALS, F.coalesce("data.stat_line", "info.msg"))
        .when(
            status == "error",
            first_non_empty(result_message, "data.description", "info.msg"),
        )
    )
    return events.select(
        "event_id",
        "logged_at",
        "log_stream",
        "code",
        invocation_id.alias("invocation_id"),
        F.when(raw_timestamp.isNull(), F.col("logged_at"))
        .otherwise(parse_instant(raw_timestamp))
        .alias("event_time"),
        coalesce_or_empty("info.thread_name").alias("thread_name"),
        unique_id.alias("unique_id"),
        substring_after_last(unique_id).alias("model_name"),
        extract_entity(unique_id).alias("entity"),
        coalesce_or_empty("data.node_info.resource_type", default_resource_type).alias(
            "resource_type"
        ),
        coalesce_or_empty("data.node_info.materialized").alias("materialized"),
        status.alias("status"),
        coalesce_or_empty(detail).alias("detail"),
        F.xxhash64(
            invocation_id,
            substring_after_last(unique_id),
            F.when(is_container_start, F.col("event_id")),
        ).alias("node_key"),
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, dropping duplicates within each input partition before the shuffle."""
    return latest_rows(events, ["event_id", "logged_at"], ["event_id"])


def parse_selected_events(
    lines: DataFrame, window: TimeWindow = ALL_TIME, invocations: Collection[str] = ()
) -> DataFrame:
    """Apply `parse_events` to lines in the window for the given invocations (all if empty), filtering before parsing."""
    lines = lines.filter(window.contains("logged_at"))
    if invocations:
        lines = lines.filter(contains_any(*invocations, "\\"))
    return parse_events(repartition_small_scan(lines, "event_id")).filter(
        is_selected("invocation_id", invocations)
    )


def get_run_events(
    lines: DataFrame, window: TimeWindow = ALL_TIME, invocations: Collection[str] = ()
) -> DataFrame:
    """Return the deduplicated output of `parse_selected_events`."""
    return deduplicate_events(parse_selected_events(lines, window, invocations))


def get_error_lines(lines: DataFrame, window: TimeWindow = ALL_TIME) -> DataFrame:
    """Return error-level lines in the window, sorted by timestamp, with their node and most specific error message."""
    errors = parse_lines(lines.filter(window.contains("logged_at")), '"error"').filter(
        "info.level = 'error'"
    )
    return (
        errors.select(
            "event_id",
            parse_instant(F.col("info.ts")).alias("timestamp"),
            coalesce_or_empty("info.invocation_id").alias("invocation_id"),
            F.coalesce(
                first_non_empty("data.node_info.node_name"),
                substring_after_last(first_non_empty("data.node_info.unique_id")),
            ).alias("entity_name"),
            coalesce_or_empty(
                first_non_empty("data.run_result.message", "data.exc", "info.msg")
            ).alias("error_message"),
        )
        .distinct()
        .orderBy(F.asc_nulls_last("timestamp"), "event_id")
    )


def filter_event_lines(lines: DataFrame) -> DataFrame:
    """Return raw lines containing a run event code, including malformed lines and duplicates."""
    event_lines = lines.filter(contains_any(*INVOCATION_CODES, CONTAINER_START))
    return event_lines.select("event_id", "logged_at", "log_stream", "message")


def _iter_log_prefixes(lines: DataFrame, initial_size: int) -> Iterator[DataFrame]:
    """Yield progressively larger log prefixes, ending with the full log. Sizing them scans only `logged_at`."""
    hourly_counts = sorted(
        lines.groupBy(period_number("logged_at", timedelta(hours=1)))
        .count()
        .dropna()
        .collect()
    )
    prefix_size, target_size = 0, initial_size
    for hour, count in hourly_counts[:-1]:
        prefix_size += count
        if prefix_size >= target_size:
            yield lines.filter(
                F.col("logged_at") < F.timestamp_seconds(F.lit((hour + 1) * 3600))
            )
            target_size = prefix_size * PREFIX_GROWTH_FACTOR
    yield lines


def get_earliest_event_lines(lines: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` distinct rows of `filter_event_lines` in log order, with their `position`.

    Messages are read only from a log prefix large enough to contain these lines.
    """
    for prefix in _iter_log_prefixes(lines, limit * PREFIX_GROWTH_FACTOR):
        earliest_lines = materialize(
            deduplicate_events(filter_event_lines(prefix))
            .orderBy(*LOG_ORDER)
            .limit(limit)
        )
        if earliest_lines.count() == limit:
            break
    numbered_lines = with_row_number(*slice_large_groups(earliest_lines, [], LOG_ORDER))
    return numbered_lines.select(
        "event_id", F.col("position").cast("int"), "logged_at", "log_stream", "message"
    )
