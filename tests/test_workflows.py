import pytest

from martwatch.functions.times import TimeWindow
from martwatch.plans.workflows import DEFAULT_PATTERN, executions, job_runs, queries
from martwatch.plans.workflows.failures import list_failures
from martwatch.sources.text_files import read_csv
from tests.building import NOW, ago, make_df
from tests.comparing import assert_rows_equal, collect_rows

# Dummy UUID matching the suffix format of execution names.
UUID = "0123abcd-0000-4000-8000-00000000abcd"
LAST_TWO_HOURS = TimeWindow(ago(hours=2), NOW)


def make_execution_polls(spark, *polls):
    defaults = {
        "fetched_at": NOW,
        "state_machine_arn": "arn:machine:raw-to-base-dev2-eu-west-1",
        "name": "load",
        "status": "SUCCEEDED",
        "start_date": ago(hours=1).isoformat(),
    }
    rows = [
        {"record_id": i, "execution_arn": f"arn:{i}", **defaults, **poll}
        for i, poll in enumerate(polls)
    ]
    return make_df(spark, "execution_polls", rows)


def make_batch_job_runs(spark, *runs):
    defaults = {
        "job_name": "raw-to-base-a-eu-west-1",
        "job_run_state": "SUCCEEDED",
        "started_on": ago(hours=1).isoformat(),
    }
    return make_df(
        spark,
        "batch_job_runs",
        [{"job_run_id": f"jr_{i}", **defaults, **run} for i, run in enumerate(runs)],
    )


def test_history_uses_latest_poll_per_execution(spark):
    history_df = executions.build_history(
        make_execution_polls(
            spark,
            {
                "execution_arn": "done",
                "stop_date": "2025-03-15T00:30:00+01:00",
                "error": "ignored",
            },
            {
                "execution_arn": "done",
                "status": "RUNNING",
                "fetched_at": ago(minutes=40),
            },
            {"execution_arn": "tied", "status": "RUNNING"},
            {"execution_arn": "tied", "status": "FAILED", "error": "States.TaskFailed"},
            {"execution_arn": "running", "status": "RUNNING", "stop_date": "pending"},
            {"execution_arn": "lost"},
            {"execution_arn": "lost", "start_date": "unknown"},
        )
    )
    assert_rows_equal(
        collect_rows(
            history_df,
            "execution_arn",
            "environment",
            "status",
            "duration_seconds",
            "error_name",
            "error_cause",
        ),
        [
            ("done", "dev2", "SUCCEEDED", 1800.0, "", ""),
            ("tied", "dev2", "FAILED", None, "States.TaskFailed", ""),
            ("running", "dev2", "RUNNING", None, "", ""),
        ],
    )


def test_environment_and_bde_extraction_requires_complete_pattern_match(spark):
    expected_environments = {
        "a:base-to-prepared-pre-1-eu-west-1": "pre-1",
        "raw-to-base-prd-eu-west-1-old": "",
        "Raw-To-Base-prd-eu-west-1": "",
        "raw-to-base-prd-eu-west-1:other": "",
    }
    polls_df = make_execution_polls(
        spark, *({"state_machine_arn": arn} for arn in expected_environments)
    )
    assert (
        dict(
            collect_rows(
                executions.build_history(polls_df), "state_machine_arn", "environment"
            )
        )
        == expected_environments
    )
    assert (
        executions.build_history(
            polls_df, machines=["Raw-To-Base-prd-eu-west-1"]
        ).count()
        == 1
    )
    expected_bdes = {
        f"a_b_12_{UUID}-retry": "a_b",
        f"a_1_{UUID}_2_{UUID}": f"a_1_{UUID}",
        "": "",
    }
    expected_bdes |= {
        name: name for name in (f"_1_{UUID}", f"a_1_{UUID.upper()}", f"a_x_{UUID}")
    }
    history_df = executions.build_history(
        make_execution_polls(spark, *({"name": name} for name in expected_bdes))
    )
    assert (
        dict(collect_rows(history_df.select("execution_name", executions.bde_name())))
        == expected_bdes
    )


def test_execution_monitor_filters_by_pattern_window_and_environment(
    spark, any_group_size
):
    polls_df = make_execution_polls(
        spark,
        {
            "start_date": ago(hours=2).isoformat(),
            "stop_date": ago(hours=1).isoformat(),
            "status": "FAILED",
            "error": "b",
        },
        {
            "start_date": NOW.isoformat(),
            "stop_date": NOW.isoformat(),
            "status": "TIMED_OUT",
        },
        {"status": "PENDING_REDRIVE"},
        {"start_date": ago(hours=5).isoformat()},
        {"start_date": ago(hours=-1).isoformat()},
        {"state_machine_arn": "raw-to-base-uat-eu-west-1"},
        {"state_machine_arn": "base-to-prepared-dev2-eu-west-1"},
    )
    monitor = executions.monitor_executions(
        polls_df, DEFAULT_PATTERN, LAST_TWO_HOURS, ["dev2"]
    )
    assert collect_rows(monitor.executions(), "execution_arn") == [
        ("arn:1",),
        ("arn:2",),
        ("arn:0",),
    ]
    assert collect_rows(monitor.totals()) == [(3, 0, 0, 1, 1, 0)]
    assert_rows_equal(collect_rows(monitor.errors()), [("", 1, 1), ("b", 1, 2)])
    assert collect_rows(monitor.durations()) == [
        ("dev2", 2, 0.0, 3600.0, 1800.0, 1800.0)
    ]
    assert monitor.statuses().count() == 3
    assert (
        executions.monitor_executions(polls_df, DEFAULT_PATTERN, LAST_TWO_HOURS)
        .executions()
        .count()
        == 4
    )


def test_success_rate_includes_executions_without_duration(spark):
    polls_df = make_execution_polls(
        spark,
        {"name": "quick", "stop_date": ago(minutes=59).isoformat()},
        {"name": "slow", "stop_date": NOW.isoformat()},
        {"name": "slow", "status": "RUNNING"},
        {"name": "never timed"},
    )
    performance_df = executions.summarize_performance_by_bde(
        executions.build_history(polls_df)
    )
    rates = collect_rows(performance_df, "bde_name", "execution_count", "success_rate")
    assert rates == [("slow", 1, 50.0), ("quick", 1, 100.0)]


def test_job_run_cost_uses_max_capacity_with_worker_count_fallback(spark, caplog):
    raw_df = make_batch_job_runs(
        spark,
        {"execution_time": 3600, "max_capacity": 10.0, "number_of_workers": 2},
        {
            "execution_time": 1800,
            "number_of_workers": 2,
            "job_run_state": "TIMEOUT",
            "started_on": NOW.isoformat(),
        },
        {
            "execution_time": 60,
            "max_capacity": 0.0,
            "number_of_workers": 2,
            "job_run_state": "FAILED",
        },
        {"job_run_state": None},
        {"started_on": "2025-02-30T00:00:00Z"},
        {"job_name": "housekeeping"},
    )
    job_runs.report_skipped_runs(raw_df)
    assert "skipped 1 job runs with an unreadable start, such as jr_4" in caplog.text
    monitor = job_runs.monitor_job_runs(raw_df, DEFAULT_PATTERN, LAST_TWO_HOURS)
    assert collect_rows(monitor.runs(), "job_run_id", "dpu_count") == [
        ("jr_1", 2),
        ("jr_0", 10),
        ("jr_2", 0),
        ("jr_3", 0),
    ]
    assert collect_rows(monitor.failures(), "job_run_id") == [("jr_1",), ("jr_2",)]
    assert collect_rows(monitor.totals()) == [
        pytest.approx((4, 1, 1, 1, 0, 0, 60, 3600, 1820, 1800, 4.84, 1.21))
    ]
    empty_monitor = job_runs.monitor_job_runs(raw_df, "no such job", LAST_TWO_HOURS)
    assert collect_rows(empty_monitor.totals()) == [
        (0, 0, 0, 0, 0, 0, None, None, None, None, 0.0, 0.0)
    ]


def test_monitor_reports_write_details_sorted_by_start_time_descending(
    spark, data_root, tmp_path
):
    for report, view_name in (
        (queries.execution_monitor_report, "executions"),
        (queries.job_run_monitor_report, "runs"),
    ):
        totals_df = report(
            spark, f"{data_root}/sf0.001", details=f"{tmp_path}/{view_name}"
        )
        files = sorted((tmp_path / view_name / view_name).glob("*.csv"))
        start_times = [
            row
            for path in files
            for row in collect_rows(read_csv(spark, str(path)), "start_time")
        ]
        assert (
            start_times == sorted(start_times, reverse=True)
            and len(start_times) == totals_df.first().total > 0
        )


def test_failures_are_ranked_by_recency_within_each_type(spark, any_group_size):
    start_times = [ago(days=3), NOW, ago(days=3), ago(minutes=1)]
    polls_df = make_execution_polls(
        spark,
        *(
            {"status": "FAILED", "start_date": start.isoformat()}
            for start in start_times
        ),
    )
    failures_df = list_failures(
        executions.build_history(polls_df),
        job_runs.history(make_batch_job_runs(spark, {"job_run_state": "TIMEOUT"}, {})),
    )
    assert dict(collect_rows(failures_df, "run_id", "position")) == {
        "arn:1": 1,
        "arn:3": 2,
        "arn:0": 3,
        "arn:2": 4,
        "jr_0": 1,
    }
