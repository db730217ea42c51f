"""Incrementally load the build tool's JSON documents from project folders into the `project_files` table."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwatch.functions.documents import parse_json_object
from martwatch.operators.execution import materialize
from martwatch.operators.rows import latest_rows
from martwatch.plans.lineage.documents import DOCUMENT_SCHEMAS, RUN_RESULTS
from martwatch.sources.inputs import get_input_path, read_input

log = logging.getLogger(__name__)

DOCUMENT_KEY = ["project_id", "file_name"]
_SECTIONS_SCHEMA = (
    "nodes map<string, string>, sources map<string, string>, results array<string>"
)


def describe_documents(files: DataFrame) -> DataFrame:
    """Add each file's `size_bytes`, whether it is `readable` as a JSON object, and if so its number of `entries`."""

    def count_entries(section: str) -> Column:
        return F.greatest(F.size(f"document.{section}"), F.lit(0)).cast("bigint")

    resource_count = count_entries("nodes") + count_entries("sources")
    entry_count = F.when(
        F.col("file_name") == RUN_RESULTS, count_entries("results")
    ).otherwise(resource_count)
    return files.select(
        "*", parse_json_object("content", _SECTIONS_SCHEMA).alias("document")
    ).select(
        *files.columns,
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.isnotnull("document").alias("readable"),
        F.when(F.isnotnull("document"), entry_count).alias("entries"),
    )


def import_documents(incoming: DataFrame, folder: str) -> DataFrame:
    """Append new or changed documents to `project_files` in `folder`, and summarize each document's latest version.

    A document that matches its latest stored version is skipped, so the import is idempotent and safe to
    rerun after an interruption. Appended documents get a `file_id` above all existing ones. Malformed
    documents are stored and logged.
    """
    spark = incoming.sparkSession
    path = get_input_path(folder, "project_files")
    columns = ["file_id", *DOCUMENT_KEY, "written_at", "content"]
    incoming.select(columns).limit(0).write.parquet(path, mode="ignore")
    existing = read_input(spark, folder, "project_files")
    digest = F.sha2("content", 256)
    latest_digests = existing.groupBy(*DOCUMENT_KEY).agg(
        F.max_by(digest, "file_id").alias("digest")
    )
    is_document = F.col("file_name").isin(*DOCUMENT_SCHEMAS)
    documents = latest_rows(
        incoming.filter(is_document), DOCUMENT_KEY, ["written_at", "file_id"]
    )
    changed = materialize(
        documents.join(latest_digests, DOCUMENT_KEY, "left").filter(
            ~digest.eqNullSafe(F.col("digest"))
        )
    )
    next_file_id = (existing.agg(F.max("file_id")).first()[0] or 0) + 1
    with_ids = changed.withColumn(
        "file_id", F.monotonically_increasing_id() + next_file_id
    )
    if not changed.isEmpty():
        with_ids.select(columns).write.parquet(path, mode="append")

    files = read_input(spark, folder, "project_files")
    latest = files.join(
        files.groupBy(*DOCUMENT_KEY).agg(F.max("file_id").alias("file_id")),
        "file_id",
        "left_semi",
    )
    summary = materialize(
        describe_documents(latest).select(
            *DOCUMENT_KEY, "size_bytes", "readable", "entries"
        )
    )
    malformed_count, example = (
        summary.filter("NOT readable")
        .agg(F.count("*"), F.min(F.struct(*DOCUMENT_KEY)))
        .first()
    )
    if malformed_count:
        log.warning(
            "%d documents are not complete JSON objects, such as project %d's %s",
            malformed_count,
            *example,
        )
    return summary
