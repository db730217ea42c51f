"""Tests for physical plan properties that results on small datasets don't reveal."""

import re

import pyarrow.parquet as pq
import pytest

from martwatch.functions.times import TimeWindow
from martwatch.jobs import JOBS
from martwatch.operators.history import current_rows
from tests.building import NOW, ago


@pytest.fixture
def executed_plan(spark, data_root, sql_conf, capsys):
    """Provide a function that runs a job with auto broadcast joins disabled and returns its final physical plan."""
    sql_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def get_plan(job_name, transform=lambda df: df, **options):
        result_df = transform(JOBS[job_name](spark, f"{data_root}/sf0.001", **options))
        result_df.collect()
        capsys.readouterr()
        result_df.explain()
        explain_output = capsys.readouterr().out
        return explain_output.rpartition("== Initial Plan ==")[0] or explain_output

    return get_plan


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("session_metric_series", {"metric_samples": 1}),
        ("session_cost_outcomes", {"run_log_lines": 1, "metric_samples": 1}),
        ("fact_orders", {"src_orders": 2, "src_order_items": 1, "src_customers": 1}),
        (
            "fact_order_items",
            {"src_order_items": 2, "src_orders": 2, "src_products": 1},
        ),
    ],
)
def test_total_rows_read_matches_expected_scan_counts(
    spark, data_root, sql_conf, rows_read, name, passes
):
    sql_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    input_dir = f"{data_root}/sf0.001"
    with rows_read() as row_counts:
        result_df = JOBS[name](spark, input_dir)
        if not name.startswith("fact_"):
            result_df.collect()
    assert sum(row_counts) == sum(
        n * pq.read_metadata(f"{input_dir}/{table}.parquet").num_rows
        for table, n in passes.items()
    )


def test_node_finishes_uses_single_shuffle_for_small_groups(executed_plan):
    assert executed_plan("node_finishes").count("Exchange ") == 1


def test_time_window_and_invocation_filters_are_pushed_down(
    spark, data_root, executed_plan
):
    invocation_id = (
        JOBS["invocation_counters"](spark, f"{data_root}/sf0.001").first().invocation_id
    )
    plan = executed_plan(
        "invocation_counters",
        window=TimeWindow(ago(days=30), NOW),
        invocations=[invocation_id],
    )
    assert re.search(
        rf"PushedFilters: .*GreaterThanOrEqual\(logged_at.*StringContains\(message,{invocation_id}",
        plan,
    )


def test_polls_are_deduplicated_before_shuffle_and_unused_columns_are_pruned(
    executed_plan,
):
    plan = executed_plan("execution_status_matrix")
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert "cause" not in plan


def test_current_rows_uses_partition_pruning(executed_plan):
    assert re.search(
        r"PartitionFilters: \[.*is_current#\d+ = Y",
        executed_plan("dim_customers", current_rows),
    )


@pytest.mark.parametrize(
    "name",
    [
        "entity_dpu_cost",
        "job_run_monitor_report",
        "dim_customers_delta",
        "metric_summary",
    ],
)
def test_scalar_values_are_added_without_cross_joins(executed_plan, name):
    assert not re.search(
        "Cartesian|NestedLoop|BroadcastExchange|Python", executed_plan(name)
    )
