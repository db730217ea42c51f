"""CSV and JSON Lines I/O for exchanging data with users and external tools.

Writers fail if the output folder already exists, so an export never overwrites an earlier one.
A `compression` codec such as gzip is reflected in the file extension, which readers use to detect it.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwatch.operators.execution import run_concurrently

log = logging.getLogger(__name__)

_CSV_DIALECT = {"header": "true", "escape": '"', "encoding": "UTF-8", "timeZone": "UTC"}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Fail if a file's header doesn't match the schema, rather than mapping columns by position.
CSV_READ_OPTIONS = {**_CSV_DIALECT, "multiLine": "true", "enforceSchema": "false"}
CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "timestampFormat": _TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV with a header. Without a schema, all columns are read as strings."""
    return spark.read.load(path, "csv", schema, **CSV_READ_OPTIONS)


def write_csv(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Write UTF-8 CSV with a header, preserving whitespace, line breaks and microsecond precision."""
    rows.write.options(**CSV_WRITE_OPTIONS).csv(path, compression=compression)


def write_csv_tables(folder: str, **tables: DataFrame) -> None:
    """Write the tables as CSV concurrently, each to `<folder>/<name>`."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        [partial(write_csv, rows, f"{folder}/{name}") for name, rows in tables.items()],
    )


def write_json_lines(
    rows: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write one JSON object per row, including null fields."""
    rows.write.options(**JSON_WRITE_OPTIONS).json(path, compression=compression)


def write_csv_and_count(rows: DataFrame, path: str) -> int:
    """Write with `write_csv` and return the row count without a second pass."""
    observation = Observation()
    write_csv(rows.observe(observation, F.count("*").alias("rows")), path)
    return observation.get["rows"]


def write_rejects(rows: DataFrame, folder: str, reason: str) -> None:
    """Write rejected input rows to `<folder>/rejected` and log a warning if there are any."""
    path = f"{folder}/rejected"
    if count := write_csv_and_count(rows, path):
        log.warning("%d %s; see %s", count, reason, path)
