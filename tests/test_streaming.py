"""Tests for streaming jobs with out-of-order data, multiple micro-batches, restarts and replays."""

import os
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from martwatch.plans.warehouse.dimensions import CUSTOMER_CONTACTS
from martwatch.sources.commits import CommitLog
from martwatch.streaming.alerts import InactivityAlerts
from martwatch.streaming.logs import (
    EventIngest,
    LiveBuffer,
    LiveModelStatus,
    LiveRecords,
)
from martwatch.streaming.warehouse import DimensionUpdater
from tests.building import NOW, ago, make_event, make_df, make_log_rows
from tests.comparing import assert_rows_equal, collect_rows

STREAMED_INPUTS = {
    "run_events_stream": ["run_log_lines"],
    "run_records_stream": ["run_log_lines"],
    "live_model_status_stream": ["run_log_lines"],
    "completed_invocations_stream": ["run_log_lines"],
    "live_monitor_buffer_stream": ["run_log_lines"],
    "silent_invocations_stream": ["run_log_lines"],
    "metric_buckets_stream": ["metric_samples"],
    "execution_upsert_stream": ["execution_polls"],
    "customer_change_stream": ["src_customers"],
    "fact_orders_stream": ["src_orders", "src_order_items"],
}


def append_input_file(source_dir, input_name, table):
    """Add a Parquet file to an input, with a later modification time than its existing files."""
    input_dir = source_dir / f"{input_name}.parquet"
    input_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    pq.write_table(table, input_dir / f"{file_index}.parquet")
    os.utime(input_dir / f"{file_index}.parquet", (0, NOW.timestamp() + file_index))


def split_into_thirds(source_dir, input_name):
    """Split an input into three chunks, randomizing row order unless it contains change records."""
    table = pq.read_table(f"{source_dir}/{input_name}.parquet")
    if input_name == "src_customers":
        table = table.sort_by([("extract_date", "ascending"), ("row_id", "ascending")])
    else:
        table = table.take(
            random.Random(input_name).sample(range(len(table)), len(table))
        )
    chunk_size = len(table) // 3 + 1
    return [
        table.slice(start, chunk_size) for start in range(0, len(table), chunk_size)
    ]


def crash_at_commit(patch, after_commit):
    """Simulate a crash just before or just after the job commits a batch to its table."""
    original_write = CommitLog.write

    def write_and_crash(commit_log, number, content):
        is_batch_commit = "batch_id" in content["progress"]
        if after_commit or not is_batch_commit:
            original_write(commit_log, number, content)
        if is_batch_commit:
            raise RuntimeError("stopped")

    patch.setattr(CommitLog, "write", write_and_crash)


def test_live_status_reflects_new_events_and_current_time(spark, tmp_path):
    start, finish, invocation_end = make_log_rows(
        [
            make_event("Q011", "model.p.a", ts=ago(minutes=9)),
            make_event("Q012", "model.p.a", ts=ago(minutes=8)),
            make_event("Z038"),
        ]
    )
    clock = [NOW]
    job = LiveModelStatus(spark, str(tmp_path), lambda: clock[-1])

    def apply_and_get_status(batch_id, line):
        job.apply_once(make_df(spark, "run_log_lines", [line]), batch_id)
        return collect_rows(job.read(), "final_status", "duration_s")

    assert apply_and_get_status(0, start) == [("running", None)]
    clock.append(NOW + timedelta(minutes=22))
    assert apply_and_get_status(0, start) == [("unknown", None)]
    clock.pop()
    assert apply_and_get_status(1, invocation_end) == [("unknown", None)]
    assert apply_and_get_status(2, finish) == [("OK", 60.0)]


@pytest.mark.parametrize("batches", [1, 4])
def test_alerts_only_on_unfinished_inactive_invocations(spark, tmp_path, batches):
    events = [
        *(("chatty", "I062", minutes) for minutes in range(5, 300, 5)),
        ("chatty", "Q011", 300),
        ("crashed", "I062", 280),
        ("crashed", "Q011", 300),
        ("at the limit", "Q011", 30),
        ("finished", "Q012", 100),
        ("finished", "Z038", 200),
        ("", "Q011", 300),
    ]
    rows = make_log_rows(
        [
            {
                "message": make_event(code, invocation=invocation_id),
                "logged_at": ago(minutes=minutes),
            }
            for invocation_id, code, minutes in events
        ]
    )
    job = InactivityAlerts(spark, str(tmp_path))
    for batch_id in range(batches):
        job.apply_once(
            make_df(spark, "run_log_lines", rows[batch_id::batches]), batch_id
        )
    assert collect_rows(job.read()) == [("crashed", ago(minutes=300), ago(minutes=280))]
    late_rows = make_log_rows(
        [
            {
                "message": make_event("Z038", invocation="crashed"),
                "logged_at": ago(minutes=279),
            }
        ]
    )
    job.apply_once(make_df(spark, "run_log_lines", late_rows), batches)
    assert job.read().isEmpty()


@pytest.mark.parametrize(("batches", "left"), [([[60, 20]], []), ([[60], [20]], [20])])
def test_buffer_is_trimmed_only_when_over_limit_after_a_batch(
    spark, tmp_path, batches, left
):
    job = LiveBuffer(spark, str(tmp_path))
    for batch_id, ages in enumerate(batches):
        start_events = [
            {
                "event_id": age,
                "message": make_event("Q011", f"model.p.m{age}", ts=ago(minutes=age)),
            }
            for age in ages
        ]
        job.apply_once(
            make_df(spark, "run_log_lines", make_log_rows(start_events)), batch_id
        )
    assert_rows_equal(
        collect_rows(job.read(), "start_time"), [(ago(minutes=age),) for age in left]
    )


def backfill(spark, first, last):
    """Generate model start log lines for one invocation, spread over two weeks."""
    timestamp = F.timestamp_seconds(F.col("id") * 7919 % (14 * 86_400))
    message = F.format_string(
        make_event("Q011", "model.p.m%d", invocation="backfill"), "id"
    )
    lines_df = spark.range(first, last, 1, 2).select(
        "id", timestamp, timestamp, F.lit("backfill"), message
    )
    return lines_df.toDF(*make_df(spark, "run_log_lines", []).columns)


def customer_changes(spark, first, last):
    changes_df = spark.range(first, last, 1, 2).selectExpr(
        "id AS row_id", "current_date() AS extract_date"
    )
    keyed_df = changes_df.withColumn(
        "customer_id", F.format_string("customer-%d", "row_id")
    )
    return make_df(spark, "src_customers", []).unionByName(
        keyed_df, allowMissingColumns=True
    )


@pytest.mark.parametrize(
    ("make_job", "rows"),
    [
        (LiveRecords, backfill),
        (EventIngest, backfill),
        (
            lambda spark, path: DimensionUpdater(spark, path, CUSTOMER_CONTACTS),
            customer_changes,
        ),
    ],
)
def test_rows_read_per_batch_stay_bounded_when_history_grows_tenfold(
    spark, tmp_path, rows_read, make_job, rows
):
    def measure_rows_read(history_size):
        job = make_job(spark, f"{tmp_path}/{history_size}")
        job.apply_once(rows(spark, 0, history_size), 0)
        with rows_read() as counts:
            job.apply_once(rows(spark, 7, 8), 1)
        return sum(counts)

    assert measure_rows_read(80_000) < 2 * max(measure_rows_read(8_000), 500)
