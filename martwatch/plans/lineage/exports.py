"""Jobs that export metadata from project documents and report the documents that cannot be parsed."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwatch.operators.execution import materialize, run_concurrently
from martwatch.operators.rows import union_all
from martwatch.operators.statistics import count_values
from martwatch.plans.lineage import catalog
from martwatch.plans.lineage.documents import (
    CATALOG,
    MANIFEST,
    RUN_RESULTS,
    parse_documents,
    get_latest_documents,
    find_rejected_projects,
)
from martwatch.plans.lineage.graphs import DependencyGraph
from martwatch.plans.lineage.relationships import extract_relationships
from martwatch.plans.lineage.results import compute_result_metrics
from martwatch.sources.table import Table
from martwatch.sources.text_files import (
    write_csv_and_count,
    write_csv,
    write_json_lines,
    write_rejects,
)

log = logging.getLogger(__name__)


def export_er_models(files: DataFrame, folder: str) -> DataFrame:
    """Write the entity-relationship model of each project with a valid catalog, and return summary counts.

    The output in `folder` consists of `entities`, `columns` and `relationships` as CSV, `models` with
    one JSON document per project, and the `rejected` projects.
    """
    spark = files.sparkSession
    catalogs, manifests = run_concurrently(
        spark,
        [
            partial(materialize, get_latest_documents(files, name))
            for name in (CATALOG, MANIFEST)
        ],
    )
    projects = catalogs.filter(F.isnotnull("document")).select("project_id")
    manifests = manifests.filter(F.isnotnull("document")).join(
        projects, "project_id", "left_semi"
    )
    entities = catalog.parse_catalog_entities(catalogs)
    relationships = materialize(extract_relationships(manifests))
    run_concurrently(
        spark,
        [
            lambda: write_csv(
                catalog.drop_nested_columns(entities), f"{folder}/entities"
            ),
            lambda: write_csv(catalog.explode_columns(entities), f"{folder}/columns"),
            lambda: write_csv(relationships, f"{folder}/relationships"),
            lambda: write_json_lines(
                _build_nested_models(projects, entities, relationships),
                f"{folder}/models",
            ),
            lambda: write_rejects(
                find_rejected_projects(files, catalogs),
                folder,
                "projects have no readable catalog",
            ),
        ],
    )
    return _compute_model_sizes(projects, manifests, entities, relationships)


def _build_nested_models(
    projects: DataFrame, entities: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Return one row per project, with its entities and relationships as arrays.

    Collecting is safe because each array is smaller than the single input value it was parsed from.
    """
    for name, df in {"entities": entities, "relationships": relationships}.items():
        records = F.sort_array(F.collect_list(F.struct(*df.drop("project_id").columns)))
        projects = projects.join(
            df.groupBy("project_id").agg(records.alias(name)), "project_id", "left"
        )
        projects = projects.withColumn(name, F.coalesce(name, F.array()))
    return projects


def _compute_model_sizes(
    projects: DataFrame,
    manifests: DataFrame,
    entities: DataFrame,
    relationships: DataFrame,
) -> DataFrame:
    combined = union_all(
        [
            entities.select("project_id", "kind", "column_count"),
            relationships.selectExpr("project_id", "kind", "0 AS column_count"),
            manifests.selectExpr(
                "project_id", "'manifest' AS kind", "0 AS column_count"
            ),
            projects.selectExpr("project_id", "'catalog' AS kind", "0 AS column_count"),
        ]
    )
    return combined.groupBy("project_id").agg(
        F.bool_or(F.col("kind") == "manifest").alias("has_manifest"),
        *count_values("kind", {"node_entities": "node", "source_entities": "source"}),
        F.sum("column_count").alias("column_count"),
        *count_values(
            "kind", {"lineage_edges": "lineage", "foreign_key_edges": "foreign_key"}
        ),
    )


def export_graphs(
    files: DataFrame,
    folder: str,
    package: str | None = None,
    include_sources: bool = True,
) -> DataFrame:
    """Write the `vertices` and `edges` of all projects as CSV, and the `rejected` projects; return the edges."""
    manifests = materialize(get_latest_documents(files, MANIFEST))
    graph = DependencyGraph.from_manifests(manifests).restrict(package, include_sources)
    vertices = graph.vertices.selectExpr(
        "project_id",
        "unique_id AS id",
        "name",
        "kind",
        "schema_name AS schema",
        "package_name AS package",
    )
    edges = graph.named_edges()
    vertex_counts, edge_count, *_ = run_concurrently(
        files.sparkSession,
        [
            lambda: dict(vertices.groupBy("kind").count().collect()),
            lambda: write_csv_and_count(edges, f"{folder}/edges"),
            lambda: write_csv(vertices, f"{folder}/vertices"),
            lambda: write_rejects(
                find_rejected_projects(files, manifests),
                folder,
                "projects have no readable manifest",
            ),
        ],
    )
    log.info("wrote %d edges between these vertices: %s", edge_count, vertex_counts)
    return edges


def export_result_metrics(files: DataFrame, folder: str) -> DataFrame:
    """Write and return the `metrics` of every run results document, and write malformed ones to `rejected`."""
    spark = files.sparkSession
    results = materialize(parse_documents(files, RUN_RESULTS))
    malformed = results.filter(F.isnull("document")).drop("document")
    metrics, _ = run_concurrently(
        spark,
        [
            lambda: Table(spark, f"{folder}/metrics").replace(
                compute_result_metrics(results)
            ),
            lambda: write_rejects(
                malformed, folder, "result documents are not complete JSON objects"
            ),
        ],
    )
    return metrics
