"""Combined report of failed workflow executions and failed job runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwatch.operators.execution import materialize
from martwatch.operators.ordering import slice_large_groups, with_row_number
from martwatch.plans.workflows.executions import filter_failed_executions
from martwatch.plans.workflows.job_runs import filter_failed_job_runs


def list_failures(executions: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Union failed executions and job runs with their reasons; `position` ranks each kind newest first."""
    failed_executions = filter_failed_executions(executions).selectExpr(
        "'execution' AS kind",
        "execution_arn AS run_id",
        "execution_name AS name",
        "environment",
        "status",
        "start_time",
        "stop_time AS end_time",
        "duration_seconds AS seconds",
        "error_name",
        "error_cause AS reason",
    )
    failed_job_runs = filter_failed_job_runs(job_runs).selectExpr(
        "'job_run' AS kind",
        "job_run_id AS run_id",
        "job_name AS name",
        "status",
        "start_time",
        "completion_time AS end_time",
        "execution_time_sec AS seconds",
        "error_message AS reason",
    )
    failures = materialize(
        failed_executions.unionByName(failed_job_runs, allowMissingColumns=True)
    )
    ranked = with_row_number(
        *slice_large_groups(failures, ["kind"], [F.desc("start_time"), "run_id"])
    )
    return ranked.select(*failures.columns, "position")
