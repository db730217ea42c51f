"""Schemas and parsers for the JSON documents in the project files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwatch.functions.documents import parse_json_object
from martwatch.operators.execution import materialize, reuse_shuffle
from martwatch.operators.rows import top_n_per_group

CATALOG = "catalog.json"
MANIFEST = "manifest.json"
RUN_RESULTS = "run_results.json"

# Read map values and array elements as JSON strings, so a schema mismatch affects only that entry.
_SECTIONS_SCHEMA = "nodes map<string, string>, sources map<string, string>"
DOCUMENT_SCHEMAS = {
    CATALOG: _SECTIONS_SCHEMA,
    MANIFEST: f"metadata struct<project_name string>, {_SECTIONS_SCHEMA}",
    RUN_RESULTS: "results array<string>",
}
ENTRY_SCHEMAS = {
    CATALOG: """
        metadata struct<type string, database string, schema string, name string, comment string, owner string>,
        stats struct<row_count struct<value variant>>, columns map<string, string>""",
    MANIFEST: """
        resource_type string, name string, source_name string, schema string, package_name string,
        depends_on struct<nodes array<string>>,
        test_metadata struct<name string, kwargs struct<column_name string, field string>>,
        attached_node string, column_name string, refs array<string>, sources array<string>""",
    RUN_RESULTS: "unique_id string, status string, execution_time double",
}
COLUMN_SCHEMA = "name string, type string, index int, comment string"


def _parse_entries(document: Column, file_name: str) -> Column:
    """Parse a document's entries. Non-object entries keep their position, with all fields set to null."""
    schema = ENTRY_SCHEMAS[file_name]
    if file_name == RUN_RESULTS:
        return document.withField(
            "results",
            F.transform(document["results"], lambda text: F.from_json(text, schema)),
        )
    parsed = document
    for section in ("nodes", "sources"):
        entries = F.transform_values(
            document[section], lambda _, text: F.from_json(text, schema)
        )
        parsed = parsed.withField(section, entries)
    return parsed


def parse_documents(files: DataFrame, file_name: str) -> DataFrame:
    """Every file of that name with its parsed `document`, null unless it is a complete JSON object."""
    top_level = parse_json_object("content", DOCUMENT_SCHEMAS[file_name]).alias(
        "document"
    )
    documents = files.filter(F.col("file_name") == file_name).select(
        "project_id", "file_id", top_level
    )
    return reuse_shuffle(
        documents.withColumn("document", _parse_entries(F.col("document"), file_name))
    )


def get_latest_documents(files: DataFrame, file_name: str) -> DataFrame:
    """Return each project's latest document, even if it is malformed. Older files are not parsed."""
    latest = (
        files.filter(F.col("file_name") == file_name)
        .groupBy("project_id")
        .agg(F.max("file_id").alias("file_id"))
    )
    return parse_documents(
        files.join(latest.select("file_id"), "file_id", "left_semi"), file_name
    )


def get_last_two_documents(files: DataFrame, file_name: str) -> DataFrame:
    """Return each project's two latest documents if both are valid, flagging the newer one with `is_new`."""
    file_ids = files.filter(F.col("file_name") == file_name).select(
        "project_id", "file_id"
    )
    latest = top_n_per_group(file_ids, ["project_id"], [F.desc("file_id")], 2)
    project_window = Window.partitionBy("project_id")
    paired = latest.withColumn("files", F.count("*").over(project_window)).filter(
        "files = 2"
    )
    documents = materialize(
        parse_documents(files.join(paired, "file_id", "left_semi"), file_name)
    )
    valid_counts = documents.groupBy("project_id").agg(
        F.max("file_id").alias("newer"), F.count("document").alias("n")
    )
    return documents.join(valid_counts.filter("n = 2"), "project_id").selectExpr(
        "*", "file_id = newer AS is_new"
    )


def explode_entries(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per `entry`, with its `section` ("node" or "source"), key and position (`place`)."""
    sections_expr = "explode(map('node', document.nodes, 'source', document.sources)) AS (section, members)"
    sections = documents.selectExpr("project_id", *extra_columns, sections_expr)
    return sections.selectExpr(
        "* EXCEPT (members)", "posexplode(members) AS (place, unique_id, entry)"
    )


def find_rejected_projects(files: DataFrame, documents: DataFrame) -> DataFrame:
    """Return projects whose document from `get_latest_documents` is missing or malformed, with the `reason`."""
    return (
        files.select("project_id")
        .distinct()
        .join(
            documents.selectExpr(
                "project_id", "file_id", "document IS NOT NULL AS readable"
            ),
            "project_id",
            "left",
        )
        .filter("readable IS NOT TRUE")
        .selectExpr(
            "project_id",
            "file_id",
            "if(file_id IS NULL, 'missing', 'not a complete JSON object') AS reason",
        )
    )
