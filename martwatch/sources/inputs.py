"""Batch and streaming readers for the declared inputs.

An input is stored at `<folder>/<name>.<format>`, which may be a single file or a folder of files. Supported formats
are Parquet, JSON Lines and CSV. The build tool's raw log files can also be supplied as `run_log_lines.log`.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from martwatch.sources.commits import path_exists
from martwatch.sources.raw_files import as_log_lines
from martwatch.sources.schemas import INPUT_SCHEMAS
from martwatch.sources.text_files import CSV_READ_OPTIONS

READ_OPTIONS = {"parquet": {}, "json": {"timeZone": "UTC"}, "csv": CSV_READ_OPTIONS}
PLAIN_LOG_FORMAT = "log"

# Process a backlog in micro-batches of this size, so an interruption loses at most one batch of work.
BATCH_BYTES = 128 << 30


def get_input_path(folder: str, name: str, file_format: str = "parquet") -> str:
    """Return the expected path of an input."""
    return f"{folder}/{name}.{file_format}"


def detect_input_format(spark: SparkSession, folder: str, name: str) -> str:
    """Return the first format in which the input exists, falling back to Parquet."""
    formats = (
        [*READ_OPTIONS, PLAIN_LOG_FORMAT] if name == "run_log_lines" else READ_OPTIONS
    )
    return next(
        (
            fmt
            for fmt in formats
            if path_exists(spark, get_input_path(folder, name, fmt))
        ),
        "parquet",
    )


def _load(
    reader: DataFrameReader | DataStreamReader, path: str, name: str, file_format: str
) -> DataFrame:
    if file_format == PLAIN_LOG_FORMAT:
        return as_log_lines(reader.text(path))
    return reader.load(
        path, file_format, INPUT_SCHEMAS[name], **READ_OPTIONS[file_format]
    )


def read_input(
    spark: SparkSession, folder: str, name: str, file_format: str | None = None
) -> DataFrame:
    """Read an input with its declared schema, detecting the format if none is given."""
    file_format = file_format or detect_input_format(spark, folder, name)
    return _load(
        spark.read, get_input_path(folder, name, file_format), name, file_format
    )


def stream_input(
    spark: SparkSession,
    folder: str,
    name: str,
    file_format: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input's files as they arrive, oldest first, using its declared schema."""
    file_format = file_format or detect_input_format(spark, folder, name)
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    # The streaming file source only accepts a single file if its path is a glob pattern.
    path_glob = get_input_path(folder, f"{{{name}}}", file_format)
    return _load(spark.readStream.options(**rate_limit), path_glob, name, file_format)
