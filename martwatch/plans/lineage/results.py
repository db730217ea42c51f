"""Metrics computed from build result documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwatch.functions.text import substring_after_last

# Status values used for models and tests in result documents.
PASSED_STATUSES = ("success", "pass")
FAILED_STATUSES = ("error", "fail")
TIME_METRICS = ("TotalExecutionTime", "ModelExecutionTime")


def get_failed_nodes(results: DataFrame) -> DataFrame:
    """Return the `project_id` and `unique_id` of each failed result entry."""
    exploded = results.selectExpr("project_id", "inline(document.results)")
    return exploded.filter(F.col("status").isin(*FAILED_STATUSES)).select(
        "project_id", "unique_id"
    )


def compute_result_metrics(results: DataFrame) -> DataFrame:
    """Compute five totals per parsed document (at `position` 0) and two metrics per result entry."""
    exploded = results.filter(F.isnotnull("document")).selectExpr(
        "file_id", "posexplode_outer(document.results)"
    )
    nodes = exploded.selectExpr(
        "file_id",
        "pos + 1 AS position",
        "coalesce(col.unique_id, 'unknown') AS unique_id",
        "coalesce(col.status, 'unknown') AS status",
        "coalesce(col.execution_time, 0) AS seconds",
    ).withColumn("passed", F.col("status").isin(*PASSED_STATUSES))
    metrics = _compute_node_metrics(nodes).unionByName(
        _compute_document_totals(nodes), allowMissingColumns=True
    )
    unit = F.when(F.col("metric_name").isin(*TIME_METRICS), "Seconds").otherwise(
        "Count"
    )
    return metrics.select(
        "file_id",
        "position",
        "metric_name",
        "value",
        unit.alias("unit"),
        "model_name",
        "resource_type",
        "status",
    )


def _compute_document_totals(nodes: DataFrame) -> DataFrame:
    status = F.col("status")
    totals = nodes.groupBy("file_id").agg(
        F.count("position").alias("ModelsTotal"),
        F.count_if("passed").alias("ModelsPassed"),
        F.count_if(status.isin(*FAILED_STATUSES)).alias("ModelsFailed"),
        F.count_if(status == "skipped").alias("ModelsSkipped"),
        F.sum("seconds").alias("TotalExecutionTime"),
    )
    return totals.unpivot("file_id", None, "metric_name", "value").withColumn(
        "position", F.lit(0)
    )


def _compute_node_metrics(nodes: DataFrame) -> DataFrame:
    enriched_nodes = nodes.filter(F.isnotnull("position")).withColumns(
        {
            "model_name": substring_after_last("unique_id"),
            "kind": F.expr(
                "if(contains(unique_id, '.'), substring_index(unique_id, '.', 1), 'unknown')"
            ),
        }
    )
    return enriched_nodes.selectExpr(
        "file_id",
        "position",
        "model_name",
        """stack(2, 'ModelExecutionTime', seconds, kind, NULL,
                    'ModelStatus', double(passed), NULL, status) AS (metric_name, value, resource_type, status)""",
    )
