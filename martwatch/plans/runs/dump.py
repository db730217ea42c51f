"""Debug dumps of the monitor's intermediate tables."""

import logging
import uuid
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwatch.operators.execution import materialize, run_concurrently
from martwatch.operators.statistics import count_values
from martwatch.plans.runs import records, status
from martwatch.plans.runs.events import (
    CONTAINER_START,
    INVOCATION_CODES,
    filter_event_lines,
    contains_any,
    deduplicate_events,
)
from martwatch.sources.text_files import read_csv, write_csv, write_json_lines

log = logging.getLogger(__name__)

LOGGED_STATUSES = ("OK", "error", "skipped", "running", "unknown")


def dump_intermediates(
    lines: DataFrame, metrics: DataFrame, output_dir: str, now: datetime
) -> dict[str, DataFrame]:
    """Write each intermediate table to a new subdirectory of `output_dir`, then read back and return the tables.

    The files are gzipped because uncompressed output would be many times larger than the stored log.
    """
    spark = lines.sparkSession
    dump_dir = (
        f"{output_dir}/dump-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    # Scan the log once, keeping lines that contain an event code or a JSON escape that could encode one.
    lines = materialize(
        deduplicate_events(
            lines.filter(contains_any(*INVOCATION_CODES, CONTAINER_START, "\\u00"))
        )
    )
    raw_events = filter_event_lines(lines)
    ordered_records = materialize(records.RunLog.from_lines(lines).records())
    statuses = materialize(status.classify_records(ordered_records, now))
    all_records = ordered_records.select(records.RECORD_COLUMNS)
    tables = {
        "all_records": all_records,
        "model_records": records.model_records(all_records),
        "test_records": records.filter_data_test_records(all_records),
        "classified_models": status.filter_models(statuses),
        "classified_tests": status.filter_data_tests(statuses),
        "session_metrics": metrics,
    }
    run_concurrently(
        spark,
        [
            partial(
                write_json_lines,
                raw_events,
                f"{dump_dir}/raw_events",
                compression="gzip",
            ),
            *(
                partial(write_csv, df, f"{dump_dir}/{name}", compression="gzip")
                for name, df in tables.items()
            ),
            partial(_log_status_counts, statuses),
        ],
    )
    reloaded_tables = {
        name: read_csv(spark, f"{dump_dir}/{name}", df.schema)
        for name, df in tables.items()
    }
    return {
        "raw_events": spark.read.json(f"{dump_dir}/raw_events", raw_events.schema),
        **reloaded_tables,
    }


def _log_status_counts(statuses: DataFrame) -> None:
    count_columns = count_values(
        "final_status", {name: name for name in LOGGED_STATUSES}
    )
    for is_test, total, *status_counts in (
        statuses.groupBy("is_test").agg(F.count("*"), *count_columns).collect()
    ):
        log.info(
            "%d %s: %s",
            total,
            "tests" if is_test else "models",
            dict(zip(LOGGED_STATUSES, status_counts)),
        )
