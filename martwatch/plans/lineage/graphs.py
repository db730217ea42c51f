"""The dependency graph of each project's models, seeds, snapshots and sources."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwatch.functions.text import matches_glob
from martwatch.operators.execution import materialize
from martwatch.operators.graph import (
    compute_degrees,
    reach_counts,
    find_reachable,
    compute_topological_levels,
)
from martwatch.operators.rows import top_n_per_group
from martwatch.plans.lineage.documents import explode_entries
from martwatch.plans.lineage.relationships import BUILDABLE_RESOURCE_TYPES

VERTEX_KEY = ["project_id", "unique_id"]


@dataclass(frozen=True)
class DependencyGraph:
    """Dependency graphs of multiple projects, stored as `vertices` with their parent IDs in `depends_on`."""

    vertices: DataFrame

    @classmethod
    def from_manifests(cls, manifests: DataFrame) -> "DependencyGraph":
        """Build the graph, materializing the vertices so that the manifests are parsed only once."""
        is_node = F.col("section") == "node"
        entries = explode_entries(manifests, "document.metadata.project_name")
        vertices = entries.filter(
            ~is_node | F.col("entry.resource_type").isin(*BUILDABLE_RESOURCE_TYPES)
        ).select(
            *VERTEX_KEY,
            F.when(is_node, F.col("entry.resource_type"))
            .otherwise("source")
            .alias("kind"),
            "entry.name",
            F.col("entry.schema").alias("schema_name"),
            "entry.package_name",
            "project_name",
            F.when(is_node, F.array_distinct("entry.depends_on.nodes")).alias(
                "depends_on"
            ),
        )
        return cls(materialize(vertices))

    def restrict(
        self, package: str | Column | None = None, include_sources: bool = True
    ) -> "DependencyGraph":
        """Return the subgraph for `package`, given as a name or as a column such as `project_name`."""
        vertices = (
            self.vertices
            if include_sources
            else self.vertices.filter("kind != 'source'")
        )
        return DependencyGraph(
            vertices
            if package is None
            else vertices.filter(F.col("package_name") == package)
        )

    def edges(self, *attributes: str) -> DataFrame:
        """Return the distinct `src` to `dst` edges, with the vertex `attributes` as `src_*` and `dst_*` columns."""

        def endpoint_exprs(prefix: str) -> list[str]:
            return [
                f"unique_id AS {prefix}",
                *(f"{attribute} AS {prefix}_{attribute}" for attribute in attributes),
            ]

        children = self.vertices.selectExpr(
            "project_id", "explode(depends_on) AS src", *endpoint_exprs("dst")
        )
        return children.join(
            self.vertices.selectExpr("project_id", *endpoint_exprs("src")),
            ["project_id", "src"],
        )

    def _both_ways(self, attribute: str) -> DataFrame:
        """Return each edge in both directions, flagging the reversed copy as `upstream`."""
        src = f"src, src_{attribute}"
        dst = f"dst, dst_{attribute}"
        stack_expr = f"stack(2, false, {src}, {dst}, true, {dst}, {src}) AS (upstream, {src}, {dst})"
        return self.edges(attribute).selectExpr("project_id", stack_expr)

    def named_edges(self) -> DataFrame:
        """Return the edges with the names of their endpoints."""
        return self.edges("name").selectExpr(
            "project_id",
            "src AS from_id",
            "src_name AS from_name",
            "dst AS to_id",
            "dst_name AS to_name",
        )

    def with_degrees(self) -> DataFrame:
        """Return the vertices with their in-degree and out-degree."""
        degrees = compute_degrees(self.edges(), ["project_id"]).withColumnRenamed(
            "vertex", "unique_id"
        )
        return self.vertices.join(degrees, VERTEX_KEY, "left").fillna(
            0, ["in_degree", "out_degree"]
        )

    def hubs(self, limit: int) -> DataFrame:
        """Return each project's top `limit` connected vertices by degree, breaking ties by ID."""
        connected = (
            self.with_degrees()
            .selectExpr(*VERTEX_KEY, "name", "in_degree + out_degree AS degree")
            .filter("degree > 0")
        )
        ranked = top_n_per_group(
            connected, ["project_id"], [F.desc("degree"), "unique_id"], limit
        )
        return ranked.select("project_id", "position", "unique_id", "name", "degree")

    def select(self, selector: str) -> DataFrame:
        """Select models by name pattern. A leading `+` adds their ancestors, a trailing `+` their descendants."""
        is_match = (F.col("kind") == "model") & matches_glob(
            "name", selector.removeprefix("+").removesuffix("+")
        )
        vertices = self.vertices.withColumn("matched", is_match.eqNullSafe(True))
        should_traverse = F.when(F.col("upstream"), selector.startswith("+")).otherwise(
            selector.endswith("+")
        )
        edges = DependencyGraph(vertices)._both_ways("matched").filter(should_traverse)
        flags = (
            find_reachable(
                edges,
                ["project_id", "upstream"],
                origin=F.when(F.col("src_matched"), "matches"),
            )
            .groupBy("project_id", F.col("vertex").alias("unique_id"))
            .agg(
                F.bool_or("upstream").alias("upstream"),
                F.bool_or(~F.col("upstream")).alias("downstream"),
            )
        )
        flagged = vertices.join(flags, VERTEX_KEY, "left").select(
            *VERTEX_KEY, "name", "matched", "upstream", "downstream"
        )
        return flagged.fillna(False).filter("matched OR upstream OR downstream")

    def reach_counts(self) -> DataFrame:
        """Count each vertex's upstream vertices, downstream vertices and upstream sources, excluding itself."""
        counts = reach_counts(
            self._both_ways("kind"),
            ["project_id", "upstream"],
            F.col("dst_kind") == "source",
        )
        all_vertices = counts.withColumnRenamed("origin", "unique_id").unionByName(
            self.vertices.select(*VERTEX_KEY), allowMissingColumns=True
        )
        return all_vertices.groupBy(*VERTEX_KEY).agg(
            F.expr("sum(if(upstream, reached, 0)) AS upstream_count"),
            F.expr("sum(if(NOT upstream, reached, 0)) AS downstream_count"),
            F.expr("sum(if(upstream, marked, 0)) AS source_count"),
        )

    def build_order(self) -> DataFrame:
        """Return each vertex's build `status` and topological level (`wave`).

        `wave` is null for vertices that are on a cycle or downstream of one.
        """
        levels = compute_topological_levels(
            self.edges(), ["project_id"]
        ).withColumnRenamed("vertex", "unique_id")
        wave = F.when(F.isnull("on_cycle"), 0).otherwise(F.col("wave"))
        status = (
            F.when(wave.isNotNull(), "buildable")
            .when(F.col("on_cycle"), "cycle")
            .otherwise("blocked")
        )
        with_levels = self.vertices.join(levels, VERTEX_KEY, "left")
        return with_levels.select(
            *VERTEX_KEY, "kind", status.alias("status"), wave.alias("wave")
        )

    def impact_of(self, failures: DataFrame) -> DataFrame:
        """Return the other vertices downstream of each failure, their distance in `hops`, and whether they failed."""
        failed = (
            failures.select(*VERTEX_KEY).distinct().withColumn("failed", F.lit(True))
        )
        vertices = materialize(
            self.vertices.select(*VERTEX_KEY, "depends_on").join(
                failed, VERTEX_KEY, "left"
            )
        )
        edges = DependencyGraph(vertices).edges("failed")
        affected = find_reachable(
            edges, ["project_id"], F.when(F.col("src_failed"), F.col("src"))
        ).filter("origin != vertex")
        also_failed = vertices.filter("failed").selectExpr(
            "project_id", "unique_id AS vertex", "failed"
        )
        return affected.join(also_failed, ["project_id", "vertex"], "left").selectExpr(
            "project_id",
            "origin AS failed_id",
            "vertex AS affected_id",
            "hops",
            "failed IS NOT NULL AS also_failed",
        )
