"""Distributed connected components for graphs with integer node IDs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwatch.operators.execution import materialize
from martwatch.operators.joins import adaptive_join

COMPONENT_EDGE_SCHEMA = "node bigint, component bigint"


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of the edges (src[i], dst[i]) and the smallest ID in each node's component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[roots]


def build_spanning_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return a minimal edge set, in `COMPONENT_EDGE_SCHEMA`, with the same connectivity as (src[i], dst[i])."""
    nodes, roots = local_components(src, dst)
    return pa.table({"node": nodes[nodes != roots], "component": roots[nodes != roots]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if chunks := list(batches):
        yield from build_spanning_edges(
            *(ids.to_numpy() for ids in pa.Table.from_batches(chunks).columns)
        ).to_batches()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every non-root node points to exactly one root and that no root has an outgoing edge."""
    nodes = edges.selectExpr(
        "inline(array(struct(node AS id, 1 AS out), struct(component AS id, 0 AS out)))"
    )
    return (
        nodes.groupBy("id")
        .agg(F.expr("sum(out) > 0 AND count(*) > 1").alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `component`, the smallest ID reachable from it.

    Each iteration contracts the edges within every partition and then applies pointer jumping, so the number of
    iterations is logarithmic in the longest path. Edges are partitioned by their larger endpoint, which avoids skew
    by spreading large components across all tasks. Each iteration is checkpointed to the shared directory.
    """
    edges = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("component"),
    )
    while not _is_star_forest(
        edges := materialize(
            edges.repartition("node").mapInArrow(
                _contract_partition, COMPONENT_EDGE_SCHEMA
            )
        )
    ):
        parents_df = edges.groupBy("node").min("component").toDF("component", "onward")
        next_component = F.coalesce("onward", "component").alias("component")
        edges = adaptive_join(edges, parents_df, ["component"]).select(
            "node", next_component
        )
    return edges


def with_component(df: DataFrame, components_df: DataFrame, node_col: str) -> DataFrame:
    """Set `component` to the smallest ID reachable from the node in `node_col`, including the node itself."""
    joined_df = adaptive_join(df, components_df.toDF(node_col, "reached"), [node_col])
    return joined_df.withColumn("component", F.coalesce("reached", node_col)).drop(
        "reached"
    )
