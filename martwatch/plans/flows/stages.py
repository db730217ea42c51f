"""The five-stage flow of a relationship sheet: entity, model view, trigger, dependency, lookup."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwatch.functions.text import comma_tokens, coalesce_or_empty, strip
from martwatch.operators.execution import materialize
from martwatch.operators.joins import adaptive_join
from martwatch.operators.rows import union_all
from martwatch.operators.statistics import count_values
from martwatch.plans.flows.sheets import fill_merged_cells, is_not_applicable
from martwatch.sources.text_files import write_csv

# The stages in flow order, named after the sheet's own headers.
ENTITY = "Entity"
MODEL_VIEW = "Model View"
TRIGGER = "Base Bde trigger"
DEPENDENCY = "Base BDE Dependancy"
LOOKUP = "Parallel lookup"

STAGE_COUNT_COLUMNS = {
    "entities": ENTITY,
    "model_views": MODEL_VIEW,
    "triggers": TRIGGER,
    "dependencies": DEPENDENCY,
    "lookups": LOOKUP,
}
EDGE_KEY = ("sheet_id", "src_stage", "src", "dst_stage", "dst")

# Edge rules for one sheet row: link every source to every target when `applies` is true.
_ROW_EDGES_EXPR = f"""stack(5,
    '{ENTITY}',     array(entity),  '{MODEL_VIEW}', array(model),   entity != '' AND model != '',
    '{MODEL_VIEW}', array(model),   '{TRIGGER}',    array(trigger), model != '' AND trigger != '',
    '{TRIGGER}',    array(trigger), '{DEPENDENCY}', dependencies,   true,
    '{DEPENDENCY}', dependencies,   '{LOOKUP}',     lookups,        true,
    '{TRIGGER}',    array(trigger), '{LOOKUP}',     lookups,        trigger != '' AND size(dependencies) = 0
) AS (src_stage, sources, dst_stage, targets, applies)"""


def build_weighted_edges(sheets: DataFrame) -> DataFrame:
    """Return each sheet's distinct edges, with their occurrence count as `weight`."""

    def clean_name(column: str) -> Column:
        return strip(coalesce_or_empty(column))

    def split_names(column: str) -> Column:
        return F.filter(comma_tokens(column), lambda token: ~is_not_applicable(token))

    filled = fill_merged_cells(sheets, ["entity"]).filter(F.isnotnull("model_view"))
    cleaned = filled.select(
        "sheet_id",
        clean_name("entity").alias("entity"),
        clean_name("model_view").alias("model"),
        clean_name("base_bde_trigger").alias("trigger"),
        split_names("base_bde_dependancy").alias("dependencies"),
        split_names("parallel_lookup").alias("lookups"),
    )
    links = cleaned.selectExpr("sheet_id", _ROW_EDGES_EXPR).filter("applies")
    edges = links.withColumn("src", F.explode("sources")).withColumn(
        "dst", F.explode("targets")
    )
    return edges.groupBy(*EDGE_KEY).agg(F.count("*").alias("weight"))


def export_edges(edges: DataFrame, path: str) -> DataFrame:
    """Write the edges as globally sorted CSV files and return them."""
    edges = materialize(edges)
    write_csv(edges.orderBy(*EDGE_KEY), path)
    return edges


def count_by_stage(edges: DataFrame) -> DataFrame:
    """Count each sheet's distinct names per stage, and its distinct and total edges."""
    nodes = (
        edges.selectExpr(
            "sheet_id",
            "stack(2, src_stage, src, weight, dst_stage, dst, NULL) AS (stage, name, weight)",
        )
        .groupBy("sheet_id", "stage", "name")
        .agg(F.count("weight").alias("leaving"), F.sum("weight").alias("weight"))
    )
    return nodes.groupBy("sheet_id").agg(
        *count_values("stage", STAGE_COUNT_COLUMNS),
        F.sum("leaving").alias("distinct_edges"),
        F.sum("weight").alias("total_edges"),
    )


def get_entity_flows(edges: DataFrame, entities: Collection[str]) -> DataFrame:
    """Return the edges reachable from `entities` in each sheet, or all edges if `entities` is empty."""
    if not entities:
        return edges
    edges = materialize(edges)
    return _get_reachable_edges(
        edges,
        edges.filter(
            (F.col("src_stage") == ENTITY) & F.col("src").isin(list(entities))
        ),
    )


def get_first_entity_flows(edges: DataFrame) -> DataFrame:
    """Return the edges reachable from each sheet's first entity by code point order."""
    edges = materialize(edges)
    entity_edges = edges.filter(F.col("src_stage") == ENTITY)
    first_entities = entity_edges.groupBy("sheet_id").agg(F.min("src").alias("src"))
    return _get_reachable_edges(
        edges,
        adaptive_join(entity_edges, first_entities, ["sheet_id", "src"], "left_semi"),
    )


def _get_reachable_edges(edges: DataFrame, start_edges: DataFrame) -> DataFrame:
    """Return `start_edges` and all edges downstream of them.

    Edges only point to later stages and lookups have no outgoing edges, so one semi-join per stage is enough.
    """
    levels = [start_edges]
    for stage in (MODEL_VIEW, TRIGGER, DEPENDENCY):
        incoming = levels[-1].filter(F.col("dst_stage") == stage)
        outgoing = edges.filter(F.col("src_stage") == stage)
        frontier = materialize(incoming.selectExpr("sheet_id", "dst AS src").distinct())
        levels.append(
            adaptive_join(outgoing, frontier, ["sheet_id", "src"], "left_semi")
        )
    return union_all(levels).select(*EDGE_KEY, "weight")
