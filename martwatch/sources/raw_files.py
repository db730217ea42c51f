"""Convert a build tool's raw logs and artifacts into the declared inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwatch.functions.keys import hash_key
from martwatch.functions.text import substring_after_last
from martwatch.functions.times import parse_instant

PROJECT_FILE_NAMES = (
    "catalog.json",
    "manifest.json",
    "run_results.json",
    "levels.csv",
    "legacy_runs.csv",
)


def as_log_lines(raw_lines: DataFrame) -> DataFrame:
    """Convert log files read by `spark.read.text` or `spark.readStream.text` to the `run_log_lines` schema.

    Each file is one log stream, and identical lines within a file are treated as duplicates.
    `logged_at` is the line's own timestamp, falling back to the file's modification time.
    """
    path = F.col("_metadata.file_path")
    modified_at = F.col("_metadata.file_modification_time")
    return raw_lines.select(
        F.xxhash64(path, "value").alias("event_id"),
        F.coalesce(
            parse_instant(F.get_json_object("value", "$.info.ts")), modified_at
        ).alias("logged_at"),
        modified_at.alias("ingested_at"),
        path.alias("log_stream"),
        F.col("value").alias("message"),
    )


def read_project_folders(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the `project_files` under `root`, one row per file.

    Each `folder` containing project files, directly or in its `target` subfolder, is one project.
    The project ID is the folder name if it is numeric, otherwise a hash of the folder path.
    """
    files = spark.read.text(
        root,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter=f"{{{','.join(PROJECT_FILE_NAMES)}}}",
    )
    path = F.col("_metadata.file_path")
    folder = F.regexp_replace(path, r"(/target)?/[^/]*\z", "")
    return files.select(
        hash_key(path).alias("file_id"),
        F.coalesce(
            substring_after_last(folder, "/").try_cast("bigint"), hash_key(folder)
        ).alias("project_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("content"),
        folder.alias("folder"),
    )
