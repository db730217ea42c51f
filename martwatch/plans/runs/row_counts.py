"""Track table row counts across builds, using the line that a build logs after every model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwatch.functions.text import coalesce_or_empty
from martwatch.functions.times import ALL_TIME, TimeWindow
from martwatch.operators.execution import materialize
from martwatch.operators.joins import adaptive_join
from martwatch.operators.ordering import (
    slice_large_groups,
    with_row_number,
    with_previous,
)
from martwatch.plans.runs.events import LOG_ORDER, parse_lines, deduplicate_events

# Matches a full row count message, capturing the relation and its row count.
ROW_COUNT_PATTERN = r"^ROW_COUNT \| ([^|]+) \| rows: ([0-9]{1,18})\z"


def parse_row_counts(lines: DataFrame) -> DataFrame:
    """Parse and deduplicate the lines that report a `relation` and its `row_count`."""
    parsed = parse_lines(
        lines, "ROW_COUNT", schema="info struct<invocation_id string, msg string>"
    )
    row_counts = parsed.filter(F.col("info.msg").rlike(ROW_COUNT_PATTERN)).select(
        "event_id",
        F.regexp_extract("info.msg", ROW_COUNT_PATTERN, 1).alias("relation"),
        "logged_at",
        coalesce_or_empty("info.invocation_id").alias("invocation_id"),
        F.regexp_extract("info.msg", ROW_COUNT_PATTERN, 2)
        .try_cast("bigint")
        .alias("row_count"),
    )
    return deduplicate_events(row_counts)


def build_row_count_history(
    lines: DataFrame, window: TimeWindow = ALL_TIME
) -> DataFrame:
    """Return the window's row counts, numbered per relation in log order, with the change from the previous count."""
    row_counts = materialize(
        parse_row_counts(lines.filter(window.contains("logged_at")))
    )
    sliced, ordering = slice_large_groups(row_counts, ["relation"], LOG_ORDER)
    history = with_row_number(
        with_previous(sliced, ordering, {"previous_count": F.col("row_count")}),
        ordering,
    )
    return adaptive_join(
        history, row_counts.groupBy("relation").count(), ["relation"]
    ).selectExpr(
        *(
            "event_id",
            "relation",
            "position",
            "logged_at",
            "invocation_id",
            "row_count",
            "previous_count",
        ),
        "row_count - previous_count AS row_change",
        "position = count AS is_latest",
    )
