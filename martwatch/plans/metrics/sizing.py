"""Resource right-sizing analysis by entity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwatch.operators.asof import nearest_join
from martwatch.operators.execution import materialize
from martwatch.operators.joins import adaptive_join
from martwatch.plans.metrics import dictionary as names
from martwatch.plans.metrics.series import ROLLUP_RUN_ID

# For each area, maps findings to SQL predicates on the area's measure. The first matching rule applies.
FINDING_RULES = {
    "memory": {
        "Memory Critical": "measure > 0.9",
        "Memory Elevated": "measure > 0.75",
        "Memory Under-utilized": "measure > 0 AND measure < 0.4",
        "Memory OK": "measure > 0",
    },
    "cpu": {
        "CPU Saturated": "measure > 0.85",
        "CPU Under-utilized": "measure > 0 AND measure < 0.2",
        "CPU OK": "measure > 0",
    },
    "spill": {"Disk Spill Detected": "measure > 0"},
    "tasks": {"Task Failures": "measure > 0"},
    "scaling": {
        "Scaling Lag": "measure < 0.5",
        "Over-provisioned Executors": "measure > 2",
    },
}

# Round ratios so that floating-point error from summation order can't push them across a threshold.
RATIO_DECIMALS = 9


def _get_metric_value(metric_name: str) -> Column:
    return F.when(F.col("metric_name") == metric_name, F.col("value"))


def compute_sizing_findings(series: DataFrame) -> DataFrame:
    """Return the matching finding and its `measure` per entity and area, skipping entities without executor counts.

    The measures are peak heap usage, peak CPU load, total spill, total failed tasks, and the ratio
    of average active executors to average needed executors.
    """
    sizing_metrics = (
        names.HEAP_USAGE,
        names.CPU_LOAD,
        names.DISK_SPILL,
        names.FAILED_TASKS,
    )
    executors = _get_metric_value(names.ACTIVE_EXECUTORS)
    session_executors = F.when(F.col("run_id_type") != ROLLUP_RUN_ID, executors)
    measures = (
        series.filter(
            F.col("metric_name").isin(
                *sizing_metrics, names.ACTIVE_EXECUTORS, names.NEEDED_EXECUTORS
            )
        )
        .groupBy("entity")
        .agg(
            F.round(F.max(_get_metric_value(names.HEAP_USAGE)), RATIO_DECIMALS).alias(
                "memory"
            ),
            F.round(F.max(_get_metric_value(names.CPU_LOAD)), RATIO_DECIMALS).alias(
                "cpu"
            ),
            F.sum(_get_metric_value(names.DISK_SPILL)).alias("spill"),
            F.sum(_get_metric_value(names.FAILED_TASKS)).alias("tasks"),
            F.coalesce(F.avg(session_executors), F.avg(executors)).alias("active"),
            F.avg(_get_metric_value(names.NEEDED_EXECUTORS)).alias("needed"),
        )
        .filter(F.isnotnull("active"))
        .withColumn(
            "scaling",
            F.round(
                F.expr("if(active > 0 AND needed > 0, active / needed, NULL)"),
                RATIO_DECIMALS,
            ),
        )
    )
    finding = F.coalesce(
        *(
            F.when((F.col("area") == area) & F.expr(condition), name)
            for area, rules in FINDING_RULES.items()
            for name, condition in rules.items()
        )
    )
    by_area = measures.unpivot("entity", list(FINDING_RULES), "area", "measure")
    return by_area.select("entity", "area", finding.alias("finding"), "measure").filter(
        F.isnotnull("finding")
    )


def compare_active_and_needed_executors(series: DataFrame) -> DataFrame:
    """Join each active executor count to the entity's needed count nearest in time, and unpivot to long format.

    Active counts come from an entity's sessions, falling back to its rollups if the sessions have none.
    """
    metric = F.col("metric_name")
    executor_counts = materialize(
        series.filter(metric.isin(names.ACTIVE_EXECUTORS, names.NEEDED_EXECUTORS))
    )
    active = executor_counts.filter(metric == names.ACTIVE_EXECUTORS).withColumn(
        "of_session", F.col("run_id_type") != ROLLUP_RUN_ID
    )
    preferred_sources = active.groupBy("entity").agg(
        F.bool_or("of_session").alias("of_session")
    )
    matched = nearest_join(
        adaptive_join(active, preferred_sources, ["entity", "of_session"], "left_semi"),
        executor_counts.filter(metric == names.NEEDED_EXECUTORS).withColumnRenamed(
            "value", "needed"
        ),
        by=["entity"],
        time="bucket_start",
        value="needed",
        prefer=["job_run_id", "job_name"],
    )
    value_columns = [
        F.col("value").alias("Active Executors"),
        F.col("needed").alias("Max Needed"),
    ]
    unpivoted = matched.unpivot(
        ["entity", "job_name", "job_run_id", "bucket_start"],
        value_columns,
        "series",
        "executors",
    )
    return unpivoted.filter(F.isnotnull("executors"))
