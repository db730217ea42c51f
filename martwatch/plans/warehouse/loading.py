"""Incremental ingestion of file deliveries into the source tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwatch.operators.execution import run_concurrently
from martwatch.operators.rows import union_tagged
from martwatch.plans.warehouse.staging import NATURAL_KEYS, SourceFolder
from martwatch.sources.inputs import detect_input_format, get_input_path
from martwatch.sources.table import Table, validate_schema

log = logging.getLogger(__name__)


def load_delivery(
    spark: SparkSession, source: str, target: str, delivery_id: str | None = None
) -> DataFrame:
    """Append the five inputs in `source` to the tables in `target`, and return a summary of each table.

    Missing tables are created. A schema mismatch in any input rejects the whole delivery. Each table
    tracks ingested files by path, size and modification time, and loads only new ones. The load is
    therefore idempotent: files in the landing directory can be replaced or added, and retrying an
    interrupted run writes no duplicates. If `delivery_id` is given, it is the sole idempotency key:
    all files are loaded if the ID is new, and none otherwise.
    """
    delivery = dict(SourceFolder(spark, source))
    tables = {
        name: Table(spark, f"{target}/{name.removeprefix('src_')}") for name in delivery
    }

    def validate_input(name: str) -> None:
        expected_schema = (
            tables[name].schema() if tables[name].exists() else delivery[name].schema
        )
        # Text formats carry no type information, so they are read with the declared schema.
        is_parquet = detect_input_format(spark, source, name) == "parquet"
        input_df = (
            spark.read.parquet(get_input_path(source, name), mergeSchema=True)
            if is_parquet
            else delivery[name]
        )
        validate_schema(input_df.schema, expected_schema, name)

    def ingest_input(name: str) -> DataFrame:
        table, input_df = tables[name], delivery[name]
        table.create(input_df.schema)
        ingested_ids = set(table.progress("deliveries", []))
        files = _fingerprint_input_files(input_df)
        if new_paths := [
            path
            for fingerprint, path in files.items()
            if (delivery_id or fingerprint) not in ingested_ids
        ]:
            new_rows = (
                input_df
                if len(new_paths) == len(files)
                else input_df.filter(F.col("_metadata.file_path").isin(new_paths))
            )
            table.append(
                new_rows,
                deliveries=sorted(
                    {*ingested_ids, *files, *filter(None, [delivery_id])}
                ),
            )
        else:
            log.info("the delivery has nothing new for %s", table.path)
        return _summarize_table(table.read(), NATURAL_KEYS[name])

    run_concurrently(spark, [partial(validate_input, name) for name in tables])
    summaries = run_concurrently(
        spark, [partial(ingest_input, name) for name in tables]
    )
    return union_tagged(
        {
            name.removeprefix("src_"): summary
            for name, summary in zip(tables, summaries)
        },
        "table_name",
    )


def _fingerprint_input_files(df: DataFrame) -> dict[str, str]:
    """Return the non-empty input files' paths, keyed by a hash of full path, size and modification time."""
    files = df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size AS size",
        "_metadata.file_modification_time AS modified",
    )
    fingerprint = F.md5(F.concat_ws(" ", "path", "size", F.unix_micros("modified")))
    return dict(files.distinct().select(fingerprint, "path").collect())


def _summarize_table(df: DataFrame, key: str) -> DataFrame:
    return df.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(key).alias("distinct_keys"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )
