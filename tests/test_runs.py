import csv
import gzip
import io
import json
import logging

import pytest

from martwatch.functions.times import TimeWindow
from martwatch.plans.runs import events, queries, records, status, summaries
from martwatch.plans.runs.incremental import RecordBuffer
from martwatch.plans.runs.records import RECORD_COLUMNS, RunLog
from martwatch.plans.runs.row_counts import build_row_count_history
from tests.building import (
    NOW,
    ago,
    container_start,
    make_event,
    make_df,
    write_inputs,
    make_log_lines,
    make_log_rows,
)
from tests.comparing import assert_rows_equal, collect_rows

A, B = "model.shop.stg_a", "model.shop.stg_b"


def make_run_log(spark, messages):
    return RunLog.from_lines(make_log_lines(spark, messages))


def test_run_events_exclude_invalid_and_duplicate_lines(spark):
    start = make_event("Q011", A)
    # Synthetic log lines, most of them deliberately malformed or irrelevant.
    rows = make_log_rows(
        [
            start,
            start.replace("Q011", "\\u0051011"),
            container_start(
                info={"code": "Q011", "invocation_id": "ignored", "ts": "2020-01-01"}
            ),
            start[:-1],
            f"[{start}]",
            "retrying after Q011",
            make_event("Q011", A, invocation=""),
            make_event("Q011", A, invocation=None),
            make_event("I062", A, msg='saw "Q012"'),
        ]
    )
    events_df = events.get_run_events(make_df(spark, "run_log_lines", rows + rows[:3]))
    assert_rows_equal(
        collect_rows(events_df, "event_id", "code", "invocation_id", "resource_type"),
        [
            (0, "Q011", "run-1", "model"),
            (1, "Q011", "run-1", "model"),
            (2, "container_start", "", ""),
        ],
    )
    assert events_df.filter("event_time = logged_at").count() == 3


def test_model_name_and_entity_depend_on_unique_id_segment_count(spark):
    expected = {
        "model.p.core.order_transform.stg_orders": ("stg_orders", "order"),
        "model.p.a.b.x_transform_transform.m": ("m", "x_transform"),
        "model.p.stg_dim_x": ("stg_dim_x", "dim_x"),
        "test.p.check.Fact_x": ("Fact_x", "Fact_x"),
        "model.stg_x": ("stg_x", ""),
        "model.p.": ("", ""),
        "": ("", ""),
    }
    events_df = events.get_run_events(
        make_log_lines(spark, [make_event("Q011", unique_id) for unique_id in expected])
    )
    assert {
        unique_id: tuple(names)
        for unique_id, *names in collect_rows(
            events_df, "unique_id", "model_name", "entity"
        )
    } == expected


def test_finish_event_matches_latest_preceding_start(spark, any_group_size):
    rows = make_log_rows(
        [
            make_event("Q012", A, ts=ago(seconds=90)),
            make_event("Q011", A, ts=ago(seconds=80)),
            make_event("Q011", A, ts=ago(seconds=70)),
            make_event("Q011", A, ts=ago(seconds=65), invocation="run-2"),
            make_event("Q011", "model.other.stg_a", ts=ago(seconds=64)),
            make_event("Q012", A, ts=ago(seconds=60)),
            make_event("Q007", A, ts=ago(seconds=75)),
            make_event("Q011", A, ts="not set"),
            make_event("Q012", A, ts=ago(seconds=10)),
            make_event("Q012", ""),
        ]
    )
    finishes_df = RunLog.from_lines(
        make_df(spark, "run_log_lines", rows[::-1] + rows)
    ).finishes()
    assert_rows_equal(
        collect_rows(finishes_df, "event_id", "duration"),
        [(0, 0.0), (5, 10.0), (6, -5.0), (8, None)],
    )


def test_finish_events_map_to_status_and_error_message(spark):
    error_data = {"run_result": {"message": "result"}, "description": "description"}
    expected_by_event = {
        make_event("Q012", A, status="SUCCESS", data=error_data): ("OK", ""),
        make_event("Q012", A, status=""): ("OK", ""),
        make_event("Q012", A, status="Skipped"): ("skipped", ""),
        make_event("Q012", A, status="Warn", data=error_data): ("Warn", ""),
        make_event("Q012", A, status="Error", data=error_data): ("error", "result"),
        make_event("Q007", A, status="fail", data=error_data): ("error", "description"),
        make_event("Q012", A, status="fail", data={"description": ""}, msg="line"): (
            "error",
            "line",
        ),
    }
    finishes_df = make_run_log(spark, expected_by_event).finishes().orderBy("event_id")
    assert collect_rows(finishes_df, "status", "error_message") == list(
        expected_by_event.values()
    )


def test_unfinished_model_is_running_until_stale_or_invocation_ends(
    spark, any_group_size
):
    run_log = make_run_log(
        spark,
        [
            make_event("Q011", A, invocation="at the limit", ts=ago(minutes=30)),
            make_event(
                "Q011", A, invocation="stale", ts=ago(minutes=30, microseconds=1)
            ),
            make_event("Q011", A, invocation="undated", ts=""),
            make_event("Z038", invocation="closed"),
            make_event("Q011", A, invocation="closed"),
            make_event(
                "Q012", A, invocation="retried", status="error", thread_name="first"
            ),
            make_event(
                "Q012", A, invocation="retried", status="success", thread_name="second"
            ),
            make_event("Q007", A, invocation="retried", status="fail"),
        ],
    )
    expected = [
        ("at the limit", "running", ""),
        ("stale", "unknown", ""),
        ("undated", "running", ""),
        ("closed", "unknown", ""),
        ("retried", "OK", "first"),
    ]
    for statuses_df in (
        status.compute_node_statuses(run_log, NOW),
        status.classify_records(run_log.records(), NOW),
    ):
        assert_rows_equal(
            collect_rows(
                status.filter_models(statuses_df),
                "invocation_id",
                "final_status",
                "thread",
            ),
            expected,
        )
        assert collect_rows(status.filter_data_tests(statuses_df), "final_status") == [
            ("error",)
        ]


def test_error_lines_are_sorted_by_time_and_use_preferred_message(spark):
    lines_df = make_log_lines(
        spark,
        [
            make_event("E016", level="error", invocation=None, msg="undated"),
            make_event(
                "Z024",
                A,
                level="error",
                ts=ago(seconds=1),
                msg="unused",
                data={"exc": "trace\nback"},
            ),
            make_event(
                "Q012",
                level="error",
                ts=ago(seconds=2),
                data={"node_info": {"node_name": "b"}},
            ),
            make_event("Q012", A, level="info", status="error"),
        ],
    )
    assert collect_rows(
        events.get_error_lines(lines_df),
        "invocation_id",
        "entity_name",
        "error_message",
    ) == [
        ("run-1", "b", ""),
        ("run-1", "stg_a", "trace\nback"),
        ("", None, "undated"),
    ]


def test_error_lines_can_be_filtered_by_lookback_hours(spark, data_root):
    source = f"{data_root}/sf0.001"
    last_week_errors = collect_rows(queries.run_log_errors(spark, source, hours=7 * 24))
    assert 0 < len(last_week_errors) < queries.run_log_errors(spark, source).count()
    assert (
        collect_rows(queries.run_log_errors(spark, source, start=ago(days=7)))
        == last_week_errors
    )


def test_earliest_event_lines_are_deduplicated(spark):
    rows = make_log_rows(
        ["Q011 first", "nothing", "cut off Z038", "container_start third"]
    )
    earliest_df = events.get_earliest_event_lines(
        make_df(spark, "run_log_lines", rows + rows), limit=2
    )
    assert_rows_equal(
        collect_rows(earliest_df, "position", "message"),
        [(1, "Q011 first"), (2, "cut off Z038")],
    )


def test_earliest_event_search_scans_past_hours_of_non_event_lines(spark):
    messages = ["Q011 first", *["chatter"] * 60, "Q012 second", *["Z038 later"] * 200]
    rows = make_log_rows(
        [
            {"message": text, "logged_at": ago(hours=300 - hour)}
            for hour, text in enumerate(messages)
        ]
    )
    earliest_df = events.get_earliest_event_lines(
        make_df(spark, "run_log_lines", rows), limit=2
    )
    assert_rows_equal(
        collect_rows(earliest_df, "position", "message"),
        [(1, "Q011 first"), (2, "Q012 second")],
    )


def test_row_count_history_is_tracked_per_relation(spark, any_group_size):
    valid_reports = ["a | rows: 10", "b  | rows: 007", "a | rows: 4", "a | rows: 4"]
    invalid_reports = [
        "a | rows: -1",
        "a | rows: 5\n",
        "a|b | rows: 5",
        " | rows: 5",
        f"a | rows: {10**18}",
    ]
    rows = make_log_rows(
        [
            make_event("I062", invocation=None, msg=f"ROW_COUNT | {text}")
            for text in valid_reports + invalid_reports
        ]
    )
    history_df = build_row_count_history(
        make_df(spark, "run_log_lines", rows[::-1] + rows)
    ).drop("event_id", "logged_at")
    assert_rows_equal(
        collect_rows(history_df),
        [
            ("a", 1, "", 10, None, None, False),
            ("a", 2, "", 4, 10, -6, False),
            ("a", 3, "", 4, 4, 0, True),
            ("b ", 1, "", 7, None, None, True),
        ],
    )


def test_summaries_use_wall_clock_time_and_apply_filters(spark):
    rows = [
        ("i", "slow", "a", "OK", ago(seconds=60), ago(seconds=10)),
        ("i", "slow", "b", "error", ago(seconds=50), NOW),
        ("j", "slow", "a", "unknown", ago(seconds=5), None),
        ("j", "quick", "c", "skipped", ago(seconds=5), NOW),
        ("j", "quick", "d", "running", ago(seconds=99), None),
    ]
    schema = (
        "invocation_id string, entity string, model_name string, final_status string"
    )
    runs_df = make_df(
        spark, f"{schema}, start_time timestamp, end_time timestamp", rows
    )
    wall_clock_df = summaries.compute_wall_clock_by_entity(
        summaries.filter_completed_runs(runs_df)
    )
    assert collect_rows(wall_clock_df) == [
        ("slow", 2, 1, 1, 60.0, 60.0, 60.0),
        ("quick", 1, 0, 1, 5.0, 5.0, 5.0),
    ]
    assert collect_rows(
        summaries.count_by_status(
            summaries.filter_completed_runs(runs_df, ["j"], ["slow"])
        )
    ) == [("unknown", 1)]
    assert_rows_equal(
        collect_rows(
            summaries.build_timeline(runs_df, NOW), "final_status", "duration_s"
        ),
        [("error", 60.0), ("unknown", 5.0), ("running", 99.0)],
    )


def test_model_is_flaky_after_two_status_changes(spark, any_group_size):
    outcomes_by_model = {
        "flaky": "OK error skipped error OK",
        "broken": "OK OK error error",
        "mended": "error OK running",
    }
    rows = [
        (f"i{i}", "e", name, outcome, NOW)
        for name, outcomes in outcomes_by_model.items()
        for i, outcome in enumerate(outcomes.split())
    ]
    schema = "invocation_id string, entity string, model_name string, final_status string, start_time timestamp"
    runs_df = make_df(
        spark, schema, [*rows[::-1], ("undated", "e", "broken", "error", None)]
    )
    assert collect_rows(summaries.find_flaky_models(runs_df)) == [
        ("e", "flaky", 4, 2, 2, "OK")
    ]


def test_refresh_reads_only_new_lines_and_updates_buffered_records(spark, tmp_path):
    rows = make_log_rows(
        [
            {
                "message": make_event("Q011", A, ts=ago(minutes=25)),
                "ingested_at": ago(minutes=1),
            },
            make_event("Q012", A, ts=ago(minutes=24)),
            make_event("Q011", B, ts=ago(minutes=5)),
            make_event("Z038", invocation="run-2", ts=ago(minutes=20)),
        ]
    )
    lines_df = make_df(spark, "run_log_lines", rows)
    RecordBuffer(spark, str(tmp_path)).fill(lines_df, before=ago(minutes=2))
    assert collect_rows(
        RecordBuffer(spark, str(tmp_path)).read().filter("record_type = 'STATUS'"),
        "duration",
    ) == [(0.0,)]

    row_before_watermark = {
        **rows[2],
        "event_id": 99,
        "message": make_event("Q011", "model.shop.never_fetched"),
    }
    extended_lines_df = make_df(spark, "run_log_lines", [*rows, row_before_watermark])
    expected = collect_rows(RunLog.from_lines(lines_df).records(), *RECORD_COLUMNS)
    for _ in range(2):
        assert_rows_equal(
            collect_rows(
                RecordBuffer(spark, str(tmp_path)).refresh(extended_lines_df, NOW)
            ),
            expected,
        )
    trimmed_df = RecordBuffer(spark, str(tmp_path)).refresh(
        extended_lines_df, ago(minutes=-10)
    )
    assert_rows_equal(
        collect_rows(trimmed_df, "record_type", "model_name"),
        [("MODEL_START", "stg_b"), ("EXECUTION_STATUS", "")],
    )


def test_future_ingestion_timestamp_does_not_skip_later_arrivals(spark, tmp_path):
    ingestion_times = {A: ago(days=-1), B: ago(minutes=-5)}
    rows = make_log_rows(
        [
            {"message": make_event("Q011", node, ts=NOW), "ingested_at": ingested_at}
            for node, ingested_at in ingestion_times.items()
        ]
    )
    for num_rows, now in ((1, NOW), (2, ago(minutes=-10))):
        source = write_inputs(tmp_path / "in", run_log_lines=rows[:num_rows])
        buffered_df = queries.run_records_refresh(
            spark, source, f"{tmp_path}/buffer", now
        )
        assert_rows_equal(
            collect_rows(buffered_df, "model_name"), [("stg_a",), ("stg_b",)][:num_rows]
        )


def test_debug_dump_does_not_overwrite_previous_dumps(
    spark, data_root, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "martwatch")
    for _ in range(2):
        queries.run_debug_dump(spark, f"{data_root}/sf0.001", str(tmp_path))
    assert [len(list(dump_dir.iterdir())) for dump_dir in tmp_path.iterdir()] == [7, 7]
    assert "models: {'OK'" in caplog.text and "tests: {'OK'" in caplog.text


SPECIAL_CHAR_ERROR = 'no column "é",\nin line 2'


@pytest.fixture
def repeated_builds(tmp_path):
    """Write synthetic inputs for 500 builds, each with a failing model, a passing test and a metric sample."""
    messages, samples = [], []
    for i in range(500):
        invocation_id = f"run-{i}"
        messages += [
            make_event("Q011", A, invocation=invocation_id),
            make_event(
                "Q012",
                A,
                invocation=invocation_id,
                status="error",
                msg=SPECIAL_CHAR_ERROR,
            ),
            make_event(
                "Q007", "test.shop.unique_a", invocation=invocation_id, status="pass"
            ),
        ]
        session = {"job_name": invocation_id, "job_run_id": "wh_build_a_14032025"}
        samples.append(
            session
            | {
                "metric_name": "load",
                "metric_type": "gauge",
                "sampled_at": NOW,
                "value": 0.5,
            }
        )
    return write_inputs(
        tmp_path / "in", run_log_lines=make_log_rows(messages), metric_samples=samples
    )


def read_compressed_files(export_dir):
    """Return the text of each part file, asserting that the export's compression ratio exceeds 5:1."""
    files = {path: path.read_bytes() for path in export_dir.glob("part-*")}
    contents = [
        gzip.decompress(raw_bytes) if path.suffix == ".gz" else raw_bytes
        for path, raw_bytes in files.items()
    ]
    assert 5 * sum(map(len, files.values())) < sum(map(len, contents)), export_dir.name
    return [content.decode() for content in contents]


def read_compressed_csv(export_dir):
    return [
        row
        for text in read_compressed_files(export_dir)
        for row in csv.DictReader(io.StringIO(text))
    ]


def test_debug_dump_is_compressed_and_contains_all_rows(
    spark, tmp_path, repeated_builds
):
    counts = dict(
        collect_rows(queries.run_debug_dump(spark, repeated_builds, f"{tmp_path}/out"))
    )
    (dump_dir,) = (tmp_path / "out").iterdir()
    exports = {
        name: read_compressed_csv(dump_dir / name)
        for name in counts
        if name != "raw_events"
    }
    exports["raw_events"] = [
        json.loads(line)
        for text in read_compressed_files(dump_dir / "raw_events")
        for line in text.splitlines()
    ]
    assert {name: len(rows) for name, rows in exports.items()} == counts
    assert counts == {
        "raw_events": 1500,
        "all_records": 2500,
        "model_records": 1500,
        "test_records": 1000,
        "classified_models": 500,
        "classified_tests": 500,
        "session_metrics": 500,
    }
    assert {row["event_id"] for row in exports["raw_events"]} == set(range(1500))
    assert {row["error_message"] for row in exports["model_records"]} == {
        "",
        SPECIAL_CHAR_ERROR,
    }
