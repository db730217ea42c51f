"""Flatten spreadsheets with merged cells and comma-separated lists into plain rows.

A sheet DataFrame has `sheet_id`, `row_no` (unique within a sheet) and any number of string columns.
"""

import logging
import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwatch.functions.text import comma_tokens, strip
from martwatch.functions.times import as_utc
from martwatch.operators.execution import materialize
from martwatch.operators.joins import adaptive_join
from martwatch.operators.ordering import Ordering, forward_fill
from martwatch.sources.text_files import read_csv, write_csv, write_json_lines

log = logging.getLogger(__name__)

ROW_KEY_COLUMNS = ("sheet_id", "row_no")
# Relationship sheet columns with vertically merged cells, and those with comma-separated lists.
MERGED_CELL_COLUMNS = ("entity", "base_bde_time_travel_status")
LIST_COLUMNS = ("base_bde_dependancy", "parallel_lookup")
# Manually entered placeholders that are treated as null.
BLANK_VALUES = ("", "N/A", "n/a")

ROWS_PER_SLICE = 10_000
WRITERS = {"csv": write_csv, "json": write_json_lines}


def snake_case(header: str) -> str:
    """Convert a header to snake_case, removing punctuation."""
    return "_".join(re.sub(r"[^\w\s]", "", header).lower().split())


def is_not_applicable(text: Column) -> Column:
    """Check whether the text equals "N/A", ignoring case."""
    return text.isin("N/A", "N/a", "n/A", "n/a")


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header, using the file path as `sheet_id` and numbering rows in file order."""
    raw = read_csv(spark, path)
    # Spark does not split multiline CSV files, so the rows of each file get consecutive IDs.
    with_ids = raw.select(
        F.col("_metadata.file_path"), F.monotonically_increasing_id(), "*"
    )
    with_ids = materialize(
        with_ids.toDF(*ROW_KEY_COLUMNS, *map(snake_case, raw.columns))
    )
    offsets = with_ids.groupBy("sheet_id").agg(F.min("row_no").alias("_start"))
    numbered = adaptive_join(with_ids, offsets, ["sheet_id"]).withColumn(
        "row_no", F.expr("row_no - _start + 1")
    )
    return numbered.drop("_start")


def fill_merged_cells(sheets: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill merged cells from the first row of each block, in slices to support large sheets."""
    sliced = sheets.withColumn("_slice", F.expr(f"row_no DIV {ROWS_PER_SLICE}"))
    return forward_fill(
        sliced, Ordering(["sheet_id"], ["row_no"], "_slice"), columns
    ).drop("_slice")


def _known(names: Sequence[str], available_columns: Sequence[str]) -> list[str]:
    for name in names:
        if snake_case(name) not in available_columns:
            log.warning("the sheet has no column %r", name)
    return [column for column in map(snake_case, names) if column in available_columns]


def flatten(
    sheets: DataFrame,
    fill: Sequence[str] = MERGED_CELL_COLUMNS,
    split: Sequence[str] = LIST_COLUMNS,
    stamp: datetime | None = None,
) -> DataFrame:
    """Clean the sheet rows and explode their list columns, keeping rows with empty lists.

    Column names in `fill` and `split` are case-insensitive and may be original headers or snake_case.
    If `stamp` is given, prepend a constant `@timestamp` column, as search indexes expect.
    """
    sheets = sheets.toDF(*map(snake_case, sheets.columns))
    data_columns = [
        column for column in sheets.columns if column not in ROW_KEY_COLUMNS
    ]
    list_columns = _known(split, data_columns)
    df = fill_merged_cells(sheets, _known(fill, data_columns)).dropna(
        "all", subset=data_columns
    )
    df = df.withColumns({column: strip(column) for column in data_columns})
    for column in list_columns:
        df = df.withColumn(
            column,
            F.explode_outer(
                F.when(~is_not_applicable(F.col(column)), comma_tokens(column))
            ),
        )
    df = df.replace(list(BLANK_VALUES), None, data_columns)
    if stamp is None:
        return df
    return df.select(
        F.lit(as_utc(stamp).isoformat(timespec="seconds")).alias("@timestamp"), "*"
    )


def export_flattened_rows(df: DataFrame, path: str, file_format: str) -> DataFrame:
    """Write flattened rows as "csv" or "json" (JSON Lines), then read them back and return them."""
    if file_format not in WRITERS:
        raise ValueError(
            f"the format must be one of {sorted(WRITERS)}, not {file_format!r}"
        )
    WRITERS[file_format](df, path)
    spark = df.sparkSession
    return (
        read_csv(spark, path, df.schema)
        if file_format == "csv"
        else spark.read.json(path, df.schema)
    )
