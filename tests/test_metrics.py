import pytest

from martwatch.functions.times import TimeWindow
from martwatch.plans.metrics import cost, sizing, summaries
from martwatch.plans.metrics.dictionary import (
    ACTIVE_EXECUTORS,
    CPU_LOAD,
    DISK_SPILL,
    HEAP_USAGE,
    KNOWN_METRICS,
    NEEDED_EXECUTORS,
    enrich_metrics,
)
from martwatch.plans.metrics.series import SessionNaming, build_session_series
from tests.building import (
    NOW,
    ago,
    container_start,
    make_event,
    make_df,
    make_log_lines,
)
from tests.comparing import assert_rows_equal, collect_rows


def sample(session_id, metric_name, value, minutes_ago=0, job="job", kind="gauge"):
    return job, session_id, metric_name, kind, ago(minutes=minutes_ago), value


def series(spark, *samples, **options):
    return build_session_series(make_df(spark, "metric_samples", samples), **options)


def test_session_id_determines_inclusion_and_entity_name(spark):
    expected = {
        "wh_build_dim_customers_18022026": "dim_customers",
        "wh_build_a_12345678_12345678": "a_12345678",
        "wh_build_a_180226": "a_180226",
        "wh_build_18022026": "18022026",
        "wh_build__18022026": "wh_build__18022026",
        "wh_build-a": "job",
        "legacy-session__role__id": "legacy-session",
        "ALL": "legacy-session",
    }
    samples = [
        sample(session_id, "m", 1.0)
        for session_id in [*expected, "whxbuild_a", "WH_BUILD_a", None]
    ]
    series_df = series(
        spark, *samples, sample("ALL", "m", 1.0, job="without a session")
    )
    assert_rows_equal(collect_rows(series_df, "job_run_id", "entity"), expected.items())


def test_time_buckets_average_finite_gauge_values(spark):
    readings = [
        (1.0, 5),
        (1.0, 5),
        (4.0, 0.01),
        (9.0, 0),
        (None, 1),
        (float("nan"), 1),
        (float("-inf"), 1),
    ]
    samples = [sample("etl.a_x", "m", value, minutes) for value, minutes in readings]
    samples += [sample("etl.a_x", "m", 99.0, kind="count"), sample("etl.a_y", "m", 7.0)]
    options = {"naming": SessionNaming("etl.a"), "entities": ["x"]}
    assert_rows_equal(
        collect_rows(series(spark, *samples, **options), "bucket_start", "value"),
        [(ago(minutes=5), 2.0), (NOW, 9.0)],
    )
    recent_df = series(
        spark,
        *samples,
        **options,
        window=TimeWindow(ago(minutes=2), ago(microseconds=1)),
    )
    assert collect_rows(recent_df, "value") == [(4.0,)]


def test_enrich_metrics_adds_metadata_with_defaults_for_unknown_metrics(spark):
    assert [len(metrics) for metrics in KNOWN_METRICS.values()] == [7, 6, 8, 2]
    known, unknown = collect_rows(
        enrich_metrics(
            make_df(spark, "metric_name string", [(HEAP_USAGE,), (HEAP_USAGE.lower(),)])
        )
    )
    assert (
        known[1:4] == ("Heap Usage (ALL)", "ratio", "Resource Utilization") and known[4]
    )
    assert unknown[1:] == (HEAP_USAGE.lower(), "", "Other", "")


def test_rollup_rows_take_precedence_per_entity_or_per_metric(spark):
    series_df = series(
        spark,
        sample("wh_build_a", HEAP_USAGE, 0.9),
        sample("wh_build_a", CPU_LOAD, 0.9),
        sample("ALL", CPU_LOAD, 0.5),
        sample("wh_build_b", CPU_LOAD, 0.2, job="other"),
        sample("wh_build_b", CPU_LOAD, 0.4, 5, job="other"),
    )
    assert_rows_equal(
        collect_rows(
            summaries.summarize_by_entity(series_df),
            "entity",
            "metric_name",
            "peak",
            "samples",
        ),
        [("a", CPU_LOAD, 0.5, 1), ("b", CPU_LOAD, 0.4, 2)],
    )
    assert_rows_equal(
        collect_rows(
            summaries.compute_health_indicators(series_df),
            "entity",
            "sessions",
            "heap_usage",
            "cpu_load",
        ),
        [("a", 1, None, 0.5), ("b", 1, None, 0.4)],
    )
    comparison_df = summaries.compare_entities(series_df)
    assert_rows_equal(
        collect_rows(comparison_df),
        [(HEAP_USAGE, "a", "Average", 0.9), (CPU_LOAD, "a", "Average", 0.5)],
    )


def test_cost_includes_driver_and_uses_last_known_worker_type(spark):
    start_events = [
        container_start(worker_type="G.2X", workers=3, region="a"),
        container_start(worker_type="G.8X", region=""),
    ]
    settings_df = cost.get_latest_settings(make_log_lines(spark, start_events))
    assert collect_rows(settings_df) == [
        ("G.8X", 3, None, None, "", "G.1X", 1.0, 16, 4)
    ]
    executor_samples = [
        sample("wh_build_a", ACTIVE_EXECUTORS, 2.0, 5),
        sample("wh_build_a", ACTIVE_EXECUTORS, 3.0),
    ]
    cost_df = cost.compute_cost_by_entity(
        series(spark, *executor_samples, sample("ALL", ACTIVE_EXECUTORS, 50.0)),
        settings_df,
    )
    assert collect_rows(cost_df) == [
        ("a", "G.1X", pytest.approx(7 / 12), pytest.approx(0.44 * 7 / 12), 2.5, 3.0)
    ]


def test_container_is_attributed_to_last_logged_session(spark):
    log_lines = [
        container_start(glue_session_id="abandoned"),
        make_event("Q012", "model.p.a", status="error"),
        container_start(glue_session_id="wh_build_a", worker_type="G.1X"),
        {
            "log_stream": "second",
            "message": container_start(
                glue_session_id="wh_build_a", worker_type="Z.2X"
            ),
        },
        {"log_stream": "second", "message": make_event("Q007", "test.p.t")},
        {
            "log_stream": "third",
            "message": container_start(glue_session_id="without metrics"),
        },
        {"log_stream": "fourth", "message": container_start(glue_session_id="")},
    ]
    outcomes_df = cost.compute_session_cost_and_outcomes(
        make_log_lines(spark, log_lines),
        series(spark, sample("wh_build_a", ACTIVE_EXECUTORS, 5.0)),
    )
    expected = [
        ("wh_build_a", 2, 1, 1, "Z.2X", 1.0, 0.44),
        ("without metrics", 1, 0, 0, "G.1X", None, None),
    ]
    assert_rows_equal(collect_rows(outcomes_df), expected)


def test_sizing_thresholds_are_exclusive(spark):
    cases = {
        (HEAP_USAGE, 0.91): "Memory Critical",
        (HEAP_USAGE, 0.9 + 1e-12): "Memory Elevated",
        (HEAP_USAGE, 0.75): "Memory OK",
        (HEAP_USAGE, 0.4): "Memory OK",
        (HEAP_USAGE, 0.39): "Memory Under-utilized",
        (HEAP_USAGE, 0.0): None,
        (CPU_LOAD, 0.86): "CPU Saturated",
        (CPU_LOAD, 0.85): "CPU OK",
        (CPU_LOAD, 0.19): "CPU Under-utilized",
        (DISK_SPILL, 0.1): "Disk Spill Detected",
        (NEEDED_EXECUTORS, 8.1): "Scaling Lag",
        (NEEDED_EXECUTORS, 8.0): None,
        (NEEDED_EXECUTORS, 2.0): None,
        (NEEDED_EXECUTORS, 1.9): "Over-provisioned Executors",
        (NEEDED_EXECUTORS, 0.0): None,
    }
    samples = [sample("wh_build_without_executors", HEAP_USAGE, 1.0)]
    for index, reading in enumerate(cases):
        samples += [
            sample(f"wh_build_{index}", *reading),
            sample(f"wh_build_{index}", ACTIVE_EXECUTORS, 4.0),
        ]
    expected = [
        (str(index), finding) for index, finding in enumerate(cases.values()) if finding
    ]
    assert_rows_equal(
        collect_rows(
            sizing.compute_sizing_findings(series(spark, *samples)), "entity", "finding"
        ),
        expected,
    )


def test_needed_executors_use_earlier_of_two_equidistant_readings(spark):
    series_df = series(
        spark,
        sample("wh_build_a", ACTIVE_EXECUTORS, 3.0, 50),
        sample("wh_build_a_01012025", NEEDED_EXECUTORS, 1.0, 60),
        sample("wh_build_a_02012025", NEEDED_EXECUTORS, 2.0, 60),
        sample("wh_build_a_03012025", NEEDED_EXECUTORS, 9.0, 40),
        sample("ALL", ACTIVE_EXECUTORS, 7.0),
        sample("wh_build_b", ACTIVE_EXECUTORS, 4.0),
    )
    assert_rows_equal(
        collect_rows(
            sizing.compare_active_and_needed_executors(series_df),
            "entity",
            "series",
            "executors",
        ),
        [
            ("a", "Active Executors", 3.0),
            ("a", "Max Needed", 2.0),
            ("b", "Active Executors", 4.0),
        ],
    )
