"""Default report time and reporting window for jobs."""

import os
from datetime import UTC, datetime, timedelta

from martwatch.functions.times import TimeWindow, as_utc

# Set this environment variable to an ISO-8601 timestamp to freeze time for all jobs and reproduce past reports.
NOW_ENV_VAR = "MARTWATCH_NOW"
REPORT_SPAN = timedelta(days=7)


def report_time(now: datetime | None = None) -> datetime:
    """Return `now` in UTC, falling back to the environment override and then to the current time."""
    now_override = os.environ.get(NOW_ENV_VAR)
    return as_utc(
        now
        or (datetime.fromisoformat(now_override) if now_override else datetime.now(UTC))
    )


def resolve_report_period(
    window: TimeWindow | None, now: datetime | None = None
) -> tuple[TimeWindow, datetime]:
    """Resolve a monitor's `window` (default: the week ending at `now`) and `now` (default: the window's end)."""
    now = report_time(now or (window and window.end))
    return window or TimeWindow(now - REPORT_SPAN, now), now
