"""Entry points for the flow jobs, which read from an input directory.

Jobs that write output use `target`, which defaults to a new directory in the shared workspace.
"""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwatch.plans.flows import levels, sheets, stages
from martwatch.sources.inputs import read_input
from martwatch.sources.workspace import generate_temp_path


def _read_edges(spark: SparkSession, source: str) -> DataFrame:
    return stages.build_weighted_edges(read_input(spark, source, "relationship_rows"))


def _read_level_files(
    spark: SparkSession, source: str, without: Collection[int] = ()
) -> DataFrame:
    return levels.inspect_headers(
        read_input(spark, source, "project_files").filter("file_name = 'levels.csv'"),
        without,
    )


def sheet_flatten(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    fill: Sequence[str] = sheets.MERGED_CELL_COLUMNS,
    split: Sequence[str] = sheets.LIST_COLUMNS,
    file_format: str = "csv",
    stamp: datetime | None = None,
    from_csv: bool = False,
) -> DataFrame:
    """Flatten the sheets to one row per dependency and lookup combination, and write the result.

    If `from_csv` is set, read the sheets from the CSV files at `source`.
    """
    sheets_df = (
        sheets.read_sheets(spark, source)
        if from_csv
        else read_input(spark, source, "relationship_rows")
    )
    flattened = sheets.flatten(sheets_df, fill, split, stamp)
    return sheets.export_flattened_rows(
        flattened, target or generate_temp_path(spark, "flat_sheets"), file_format
    )


def relationship_edges(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the weighted edges of each sheet's five-stage flow as CSV."""
    return stages.export_edges(
        _read_edges(spark, source), target or generate_temp_path(spark, "flow_edges")
    )


def relationship_closure(
    spark: SparkSession, source: str, entities: Collection[str] | None = None
) -> DataFrame:
    """Return each sheet's edges that are reachable from `entities` (by default, the sheet's first entity)."""
    edges = _read_edges(spark, source)
    return (
        stages.get_first_entity_flows(edges)
        if entities is None
        else stages.get_entity_flows(edges, entities)
    )


def relationship_stage_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each sheet's edges and its nodes per stage."""
    return stages.count_by_stage(_read_edges(spark, source))


def level_flow_links(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the flows between adjacent levels of all table paths."""
    return levels.export_links(
        _read_level_files(spark, source),
        target or generate_temp_path(spark, "level_flows"),
    )


def level_flows_missing_level(
    spark: SparkSession, source: str, level: int = 2
) -> DataFrame:
    """Return the flows with `level` excluded, so that its neighbouring levels become adjacent."""
    return levels.links(
        levels.explode_path_steps(_read_level_files(spark, source, without=[level]))
    )


def level_flow_nodes(spark: SparkSession, source: str) -> DataFrame:
    """Return the nodes of the multi-level flow, numbered consecutively."""
    return levels.build_nodes(
        levels.explode_path_steps(_read_level_files(spark, source))
    )


def level_network_edges(spark: SparkSession, source: str) -> DataFrame:
    """Return the weighted edges between tables across all levels."""
    return levels.build_network_edges(
        levels.explode_path_steps(_read_level_files(spark, source))
    )


def level_first_seen(spark: SparkSession, source: str) -> DataFrame:
    """Return the level at which each table in the network first appears."""
    return levels.find_first_occurrences(
        levels.explode_path_steps(_read_level_files(spark, source))
    )
