"""Entry points for the lineage jobs, which read from an input directory.

Jobs that write output use `target` or `details`, which default to a new directory in the shared workspace.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwatch.plans.lineage import catalog, exports
from martwatch.plans.lineage.documents import (
    CATALOG,
    MANIFEST,
    RUN_RESULTS,
    get_last_two_documents,
    get_latest_documents,
)
from martwatch.plans.lineage.graphs import DependencyGraph
from martwatch.plans.lineage.importing import import_documents
from martwatch.plans.lineage.relationships import (
    extract_relationships,
    build_table_lineage,
)
from martwatch.plans.lineage.results import get_failed_nodes
from martwatch.sources.inputs import read_input
from martwatch.sources.raw_files import read_project_folders
from martwatch.sources.text_files import write_csv_tables
from martwatch.sources.workspace import generate_temp_path


def _files(spark: SparkSession, source: str) -> DataFrame:
    return read_input(spark, source, "project_files")


def _read_catalog_entities(spark: SparkSession, source: str) -> DataFrame:
    return catalog.parse_catalog_entities(
        get_latest_documents(_files(spark, source), CATALOG)
    )


def _read_dependency_graph(spark: SparkSession, source: str) -> DependencyGraph:
    return DependencyGraph.from_manifests(
        get_latest_documents(_files(spark, source), MANIFEST)
    )


def catalog_entities(spark: SparkSession, source: str) -> DataFrame:
    """Return the tables and views in each project's latest catalog."""
    return catalog.drop_nested_columns(_read_catalog_entities(spark, source))


def catalog_columns(spark: SparkSession, source: str) -> DataFrame:
    """Return the columns of every catalog entity, in their declared order."""
    return catalog.explode_columns(_read_catalog_entities(spark, source))


def catalog_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Return the columns added, removed or retyped between each project's two latest catalogs."""
    return catalog.detect_column_changes(
        get_last_two_documents(_files(spark, source), CATALOG)
    )


def er_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Return the lineage edges and foreign keys in each project's latest manifest."""
    return extract_relationships(get_latest_documents(_files(spark, source), MANIFEST))


def er_model_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each project's entity-relationship model as CSV and JSON, and return summary counts."""
    return exports.export_er_models(
        _files(spark, source), target or generate_temp_path(spark, "er_models")
    )


def table_lineage_rewire(
    spark: SparkSession, source: str, details: str | None = None
) -> DataFrame:
    """Return the edges between sources and base tables.

    Also write the edges and the kept and dropped entities to the `details` directory.
    """
    lineage = build_table_lineage(
        catalog_entities(spark, source), er_relationships(spark, source)
    )
    lineage.report()
    details = details or generate_temp_path(spark, "table_lineage")
    write_csv_tables(
        details, kept=lineage.kept, dropped=lineage.dropped, edges=lineage.edges
    )
    return lineage.edges


def model_graph_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    package: str | None = None,
    include_sources: bool = True,
) -> DataFrame:
    """Write each project's dependency graph as CSV and return its edges."""
    folder = target or generate_temp_path(spark, "dependency_graphs")
    return exports.export_graphs(
        _files(spark, source), folder, package, include_sources
    )


def package_graph_degrees(spark: SparkSession, source: str) -> DataFrame:
    """Return the in-degree and out-degree of every vertex within its project's own package."""
    degrees = (
        _read_dependency_graph(spark, source)
        .restrict(F.col("project_name"))
        .with_degrees()
    )
    return degrees.select(
        "project_id",
        "unique_id",
        "kind",
        "name",
        "schema_name",
        "in_degree",
        "out_degree",
    )


def model_hubs(spark: SparkSession, source: str, limit: int = 10) -> DataFrame:
    """Return each project's highest-degree vertices."""
    return _read_dependency_graph(spark, source).hubs(limit)


def model_selection(
    spark: SparkSession, source: str, selector: str = "+dim_*+"
) -> DataFrame:
    """Return the vertices matching `selector`: `name`, `+name`, `name+` or `+name+`, with `*` as a wildcard."""
    return _read_dependency_graph(spark, source).select(selector)


def model_reach_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the vertices upstream and downstream of every vertex."""
    return _read_dependency_graph(spark, source).reach_counts()


def model_build_order(spark: SparkSession, source: str) -> DataFrame:
    """Return each vertex's topological level (`wave`), flagging vertices blocked by a dependency cycle."""
    return _read_dependency_graph(spark, source).build_order()


def failure_downstream_impact(spark: SparkSession, source: str) -> DataFrame:
    """Return the vertices downstream of each failure in a project's latest build."""
    return _read_dependency_graph(spark, source).impact_of(
        get_failed_nodes(get_latest_documents(_files(spark, source), RUN_RESULTS))
    )


def run_results_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the totals and per-node metrics from every build's run results document."""
    return exports.export_result_metrics(
        _files(spark, source), target or generate_temp_path(spark, "result_metrics")
    )


def project_folders_import(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the JSON documents from the project folders under `source` into the input directory `target`."""
    return import_documents(
        read_project_folders(spark, source),
        target or generate_temp_path(spark, "imported_projects"),
    )
