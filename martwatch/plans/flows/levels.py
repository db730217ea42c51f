"""Data flows along table paths. Each file has its own `level<N>_table` columns, in any order, and a `count` column."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwatch.operators.execution import materialize, run_concurrently
from martwatch.operators.ordering import slice_large_groups, with_row_number
from martwatch.sources.table import Table
from martwatch.sources.text_files import write_rejects

LEVEL_HEADER_PATTERN = r"^level([0-9]+)_table\z"
LINK_COLUMNS = ("source_level", "source", "target_level", "target")


def inspect_headers(
    files: DataFrame, excluded_levels: Collection[int] = ()
) -> DataFrame:
    """Parse each file's header into sorted `levels` with column indexes, `count_column` and any rejection `reason`.

    Columns for the level numbers in `excluded_levels` are ignored.
    """
    header = F.split(F.regexp_extract("content", r"^([^\n]*?)(?:\r?\n|\z)", 1), ",")
    indexed_columns = F.transform(
        header,
        lambda name, index: F.struct(
            F.regexp_extract(name, LEVEL_HEADER_PATTERN, 1)
            .try_cast("int")
            .alias("level"),
            index.alias("column"),
        ),
    )
    levels = F.filter(
        indexed_columns,
        lambda entry: entry["level"].isNotNull()
        & ~entry["level"].isin(list(excluded_levels)),
    )
    inspected_files = files.withColumns(
        {
            "levels": F.sort_array(levels),
            "count_column": F.array_position(header, "count").cast("int") - 1,
        }
    )
    rejection_reason = """CASE WHEN content IS NULL THEN 'no content' WHEN count_column < 0 THEN 'no count column'
                WHEN size(levels) < 2 THEN 'fewer than two level columns' END"""
    return inspected_files.withColumn("reason", F.expr(rejection_reason))


def explode_path_steps(inspected_files: DataFrame) -> DataFrame:
    """Explode valid files into one row per non-empty level cell, with its line's `count` and its neighbours.

    `next_level` and `next_name` come from the file's next level column, and `has_previous` is true
    if the previous one contains a table name. An empty cell breaks the path.
    """
    lines = inspected_files.filter(F.isnull("reason")).select(
        "file_id",
        "levels",
        "count_column",
        F.posexplode(F.split("content", r"\r?\n")).alias("line", "text"),
    )
    cells = lines.filter("line > 0").withColumn("cells", F.split("text", ","))
    raw_count = F.get("cells", "count_column")
    paths = cells.select(
        "file_id",
        "line",
        F.col("levels.level").alias("levels"),
        F.expr(
            "transform(levels, entry -> nullif(get(cells, entry.column), '')) AS names"
        ),
        F.coalesce(
            F.when(raw_count.rlike(r"^-?[0-9]+\z"), raw_count.try_cast("bigint")),
            F.lit(0),
        ).alias("count"),
    )
    return (
        paths.selectExpr("*", "posexplode(names) AS (step, name)")
        .filter(F.isnotnull("name"))
        .selectExpr(
            "file_id",
            "line",
            "get(levels, step) AS level",
            "name",
            "count",
            "get(levels, step + 1) AS next_level",
            "get(names, step + 1) AS next_name",
            "get(names, step - 1) IS NOT NULL AS has_previous",
        )
    )


def links(steps: DataFrame) -> DataFrame:
    """Sum counts into a `value` for each pair of linked tables on adjacent levels."""
    grouped = steps.filter(F.isnotnull("next_name")).groupBy(
        "level", "name", "next_level", "next_name"
    )
    return grouped.agg(F.sum("count")).toDF(*LINK_COLUMNS, "value")


def export_links(inspected_files: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the `links` of valid files, and record rejected files with their rejection reason."""
    spark = inspected_files.sparkSession
    rejected_files = inspected_files.filter(F.isnotnull("reason")).select(
        "file_id", "reason"
    )
    links_df, _ = run_concurrently(
        spark,
        [
            lambda: Table(spark, f"{output_dir}/links").replace(
                links(explode_path_steps(inspected_files))
            ),
            lambda: write_rejects(
                rejected_files, output_dir, "level files were rejected"
            ),
        ],
    )
    return links_df


def build_nodes(steps: DataFrame) -> DataFrame:
    """Build one node per level and table with its inflow and outflow, numbered from 0 by level and first occurrence."""
    nodes = steps.groupBy("level", "name").agg(
        F.min(F.struct("file_id", "line")).alias("first_seen"),
        F.expr("sum(if(has_previous, count, 0)) AS inflow"),
        F.expr("sum(if(next_name IS NULL, 0, count)) AS outflow"),
    )
    numbered_nodes = with_row_number(
        *slice_large_groups(materialize(nodes), [], ["level", "first_seen", "name"])
    )
    return numbered_nodes.selectExpr(
        "level", "name", "position - 1 AS node_id", "inflow", "outflow"
    )


def build_network_edges(steps: DataFrame) -> DataFrame:
    """Sum counts into an edge `weight` for each source-target pair across all levels."""
    grouped = steps.filter(F.isnotnull("next_name")).groupBy("name", "next_name")
    return grouped.agg(F.sum("count")).toDF("source", "target", "weight")


def find_first_occurrences(steps: DataFrame) -> DataFrame:
    """Return the level and file of each table name's first occurrence, in file, line and level order."""
    first_occurrence = F.min(F.struct("file_id", "line", "level")).alias("first")
    return (
        steps.groupBy("name")
        .agg(first_occurrence)
        .select("name", "first.level", "first.file_id")
    )
