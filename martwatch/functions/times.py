"""Helpers for timestamps, durations and time windows, always in UTC."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 timestamp patterns: the form common in logs, and any calendar form (extended or basic, any precision).
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_COMMON_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_TIMESTAMP_PATTERN = rf"^(\d{{4}})(-?)(\d\d)\2(\d\d)(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?({_OFFSET})?)?\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a UTC timestamp literal."""
    return F.lit(as_utc(dt))


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Malformed or invalid values yield null."""
    extended = F.regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$3-$4T$5:$6:$7.$8 $9")
    padded = F.regexp_replace(
        F.regexp_replace(extended, r"(?<=[T:.])(?=[:. ])", "00"), r" \z", "Z"
    )
    normalized = (
        F.when(text.rlike(rf"{_COMMON_TIMESTAMP_PATTERN}{_OFFSET}\z"), text)
        .when(text.rlike(rf"{_COMMON_TIMESTAMP_PATTERN}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), F.replace(padded, F.lit(" ")))
    )
    return normalized.try_cast("timestamp")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def rounded_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in seconds, rounded to two decimal places with ties away from zero.

    Rounding is done on integer microseconds so that floating-point error cannot affect ties.
    """
    return F.round(F.unix_micros(end) - F.unix_micros(start), -4) / 1e6


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / int(period.total_seconds()))


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `period`."""
    return F.timestamp_seconds(
        period_number(timestamp, period) * int(period.total_seconds())
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as "yyyy-MM-dd HH:mm:ss" in UTC, plus any fractional seconds without trailing zeros."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )


@dataclass(frozen=True)
class TimeWindow:
    """A time range with inclusive bounds. Omitting a bound leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and as_utc(self.start) >= as_utc(self.end):
            raise ValueError(
                f"the window's start ({self.start}) must be before its end ({self.end})"
            )

    def contains(self, column: str) -> Column:
        """Check whether a timestamp column is within the window. Uses plain comparisons to allow predicate pushdown."""
        predicate = F.lit(True)
        if self.start:
            predicate &= F.col(column) >= timestamp_literal(self.start)
        if self.end:
            predicate &= F.col(column) <= timestamp_literal(self.end)
        return predicate

    def contains_or_null(self, column: str) -> Column:
        """Like `contains`, but also match null timestamps."""
        return self.contains(column) | F.isnull(column)


ALL_TIME = TimeWindow()
