"""Extract lineage edges and foreign keys between entities, and reduce them to sources and base tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwatch.functions.text import first_non_empty
from martwatch.operators.execution import materialize
from martwatch.operators.graph import find_reachable
from martwatch.operators.rows import count_rows
from martwatch.plans.lineage.documents import explode_entries

log = logging.getLogger(__name__)

# The resource types that are built into tables or views.
BUILDABLE_RESOURCE_TYPES = ("model", "seed", "snapshot")

RELATIONSHIP_COLUMNS = [
    "project_id",
    "kind",
    "from_id",
    "from_column",
    "to_id",
    "to_column",
]


def extract_relationships(manifests: DataFrame) -> DataFrame:
    """Return the lineage edges and foreign keys declared in the manifests, without deduplicating them."""
    entries = materialize(explode_entries(manifests))
    return _extract_foreign_keys(entries).unionByName(
        _extract_lineage_edges(entries), allowMissingColumns=True
    )


def _extract_lineage_edges(entries: DataFrame) -> DataFrame:
    buildable = entries.filter(
        (F.col("section") == "node")
        & F.col("entry.resource_type").isin(*BUILDABLE_RESOURCE_TYPES)
    )
    return buildable.selectExpr(
        "project_id",
        "'lineage' AS kind",
        "explode(entry.depends_on.nodes) AS from_id",
        "unique_id AS to_id",
    )


def _extract_foreign_keys(entries: DataFrame) -> DataFrame:
    """Return one edge per relationship test, to the referenced model or, if it has no refs, the referenced source.

    Models are matched by name and sources by (source name, table name). The first match in the manifest is used.
    """
    targets = (
        entries.filter("section = 'source' OR entry.resource_type = 'model'")
        .groupBy(
            "project_id",
            F.col("section").alias("target_section"),
            F.expr("if(section = 'source', entry.source_name, '') AS target_group"),
            F.col("entry.name").alias("target_name"),
        )
        .agg(F.min_by("unique_id", "place").alias("to_id"))
    )
    first_ref = F.get("entry.refs", 0)
    first_source = F.from_json(F.get("entry.sources", 0), "array<string>")
    model_name = F.coalesce(
        F.from_json(first_ref, "name string")["name"],
        F.try_element_at(F.from_json(first_ref, "array<string>"), F.lit(-1)),
    )
    references_model = F.array_size("entry.refs") > 0
    tests = entries.filter(
        """section = 'node' AND entry.resource_type = 'test'
           AND entry.test_metadata.name = 'relationships' AND entry.attached_node != ''"""
    ).select(
        "project_id",
        F.lit("foreign_key").alias("kind"),
        F.col("entry.attached_node").alias("from_id"),
        F.coalesce(
            first_non_empty("entry.test_metadata.kwargs.column_name"),
            "entry.column_name",
        ).alias("from_column"),
        F.col("entry.test_metadata.kwargs.field").alias("to_column"),
        F.when(references_model, "node").otherwise("source").alias("target_section"),
        F.when(references_model, "")
        .otherwise(F.get(first_source, 0))
        .alias("target_group"),
        F.when(references_model, model_name)
        .otherwise(F.get(first_source, 1))
        .alias("target_name"),
    )
    return tests.join(
        targets, ["project_id", "target_section", "target_group", "target_name"]
    ).select(RELATIONSHIP_COLUMNS)


@dataclass(frozen=True)
class TableLineage:
    """A lineage graph of sources and base tables: the kept entities, dropped entities and edges."""

    kept: DataFrame
    dropped: DataFrame
    edges: DataFrame

    def report(self) -> dict[str, int]:
        """Log and return the row count of each DataFrame."""
        dfs = {"kept": self.kept, "dropped": self.dropped, "edges": self.edges}
        row_counts = dict(count_rows(dfs, "part").collect())
        log.info(
            "kept %(kept)d entities and dropped %(dropped)d, leaving %(edges)d edges",
            row_counts,
        )
        return row_counts


def build_table_lineage(entities: DataFrame, relationships: DataFrame) -> TableLineage:
    """Keep only sources and base tables, reconnecting lineage across the dropped entities.

    Foreign keys are kept only if both endpoints are kept, and are never traversed.
    """
    should_keep = F.col("entity_type").rlike(r"(?i)^base table\z").eqNullSafe(True) | (
        F.col("kind") == "source"
    )
    entities = materialize(entities)
    kept_ids = entities.filter(should_keep).select("project_id", "unique_id").distinct()

    def filter_by_kept_endpoint(edges: DataFrame, endpoint: str) -> DataFrame:
        return edges.join(
            kept_ids.withColumnRenamed("unique_id", endpoint),
            ["project_id", endpoint],
            "left_semi",
        )

    lineage = relationships.filter("kind = 'lineage'").selectExpr(
        "project_id", "from_id AS src", "to_id AS dst"
    )
    flagged_edges = lineage.join(
        kept_ids.selectExpr("project_id", "unique_id AS src", "unique_id AS kept_src"),
        ["project_id", "src"],
        "left",
    )
    reachable = find_reachable(
        flagged_edges,
        ["project_id"],
        origin=F.col("kept_src"),
        onward=F.isnull("kept_src"),
    )
    transitive_edges = reachable.filter("origin != vertex").selectExpr(
        "project_id", "'lineage' AS kind", "origin AS from_id", "vertex AS to_id"
    )
    foreign_keys = filter_by_kept_endpoint(
        relationships.filter("kind = 'foreign_key'"), "from_id"
    )
    edges = filter_by_kept_endpoint(
        foreign_keys.unionByName(transitive_edges, allowMissingColumns=True), "to_id"
    )
    return TableLineage(
        entities.filter(should_keep),
        entities.filter(~should_keep),
        materialize(edges.select(RELATIONSHIP_COLUMNS)),
    )
