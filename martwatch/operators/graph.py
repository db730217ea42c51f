"""Exact traversal and topological ordering of many directed graphs, supporting cycles and any path length.

Edges run from `src` to `dst`, and the `by` columns identify the graph. Vertex and search IDs are
strings.

Each graph comes from a single document, so its edge list is smaller than one input value and always
fits in a task. The bottleneck is compute: searching from every vertex takes quadratic time. A
graph's searches are therefore sharded across as many tasks as needed, each with a copy of the
edges. This takes two shuffles regardless of graph size or depth.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwatch.operators.execution import get_shuffle_partitions

# Number of searches that justifies replicating the graph to another task.
SEARCHES_PER_SHARE = 256
ROWS_PER_BATCH = 10_000


def compute_degrees(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the `in_degree` and `out_degree` of each `vertex` with an edge. Self-loops count toward both."""
    endpoints = edges.select(
        *by, F.posexplode(F.array("src", "dst")).alias("end", "vertex")
    )
    return endpoints.groupBy(*by, "vertex").agg(
        F.count_if(F.col("end") == 1).alias("in_degree"),
        F.count_if(F.col("end") == 0).alias("out_degree"),
    )


def find_reachable(
    edges: DataFrame, by: Sequence[str], origin: Column, onward: Column | bool = True
) -> DataFrame:
    """Return every `vertex` reachable from each `origin`, with the shortest distance in `hops`.

    `origin` identifies the search that uses an edge as its first hop, and is null for other edges.
    `onward` controls whether an edge can be traversed after the first hop.
    """

    def emit_distances(origin_id, distances, marked):
        return ((origin_id, *entry) for entry in distances.items())

    search_columns = {"origin": origin, "onward": F.lit(onward), "marked": F.lit(False)}
    return _breadth_first_search(
        edges.withColumns(search_columns),
        by,
        emit_distances,
        "origin string, vertex string, hops int",
    )


def reach_counts(edges: DataFrame, by: Sequence[str], marked: Column) -> DataFrame:
    """Count the other vertices `reached` from each source vertex (`origin`), and how many are `marked`.

    `marked` is true for edges whose `dst` is marked. Origin-vertex pairs are never materialized.
    """

    def emit_counts(origin_id, distances, marked_vertices):
        reachable = distances.keys() - {origin_id}
        return [(origin_id, len(reachable), len(reachable & marked_vertices))]

    search_columns = {"origin": F.col("src"), "onward": F.lit(True), "marked": marked}
    return _breadth_first_search(
        edges.withColumns(search_columns),
        by,
        emit_counts,
        "origin string, reached bigint, marked bigint",
    )


def compute_topological_levels(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the topological level (`wave`) and `on_cycle` flag of each `vertex` with an edge.

    The level is the length of the longest path to the vertex, or null on or downstream of a cycle.
    """

    def dfs_postorder(roots, adjacency, visited):
        """Yield unvisited vertices in postorder using an iterative depth-first search."""
        stack = [(None, iter(roots))]
        while stack:
            next_vertex = next(
                (vertex for vertex in stack[-1][1] if vertex not in visited), None
            )
            if next_vertex is not None:
                visited.add(next_vertex)
                stack.append((next_vertex, iter(adjacency[next_vertex])))
            elif (finished := stack.pop()[0]) is not None:
                yield finished

    def assign_levels(edge_rows, shard, num_shards):
        children = defaultdict(set)
        parents = defaultdict(set)
        for src, dst in edge_rows:
            children[src].add(dst)
            parents[dst].add(src)
        # Kosaraju's algorithm yields the strongly connected components in topological order.
        assigned, levels = set(), {}
        for root in reversed(list(dfs_postorder(list(children), children, set()))):
            component = list(dfs_postorder([root], parents, assigned))
            for vertex in component:
                if all(parent in levels for parent in parents[vertex]):
                    levels[vertex] = max(
                        (levels[parent] + 1 for parent in parents[vertex]), default=0
                    )
                yield vertex, levels.get(vertex), len(
                    component
                ) > 1 or vertex in parents[vertex]

    return _apply_per_graph(
        edges,
        by,
        ("src", "dst"),
        F.lit(1),
        assign_levels,
        "vertex string, wave int, on_cycle boolean",
    )


def _breadth_first_search(
    edges: DataFrame,
    by: Sequence[str],
    emit_rows: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Run a BFS per origin and return the rows from `emit_rows(origin, distances, marked_vertices)`."""

    def run_searches(edge_rows, shard, num_shards):
        first_hops = defaultdict(set)
        successors = defaultdict(set)
        marked_vertices = set()
        for src, dst, origin, onward, is_marked in edge_rows:
            if origin is not None:
                first_hops[origin].add(dst)
            if onward:
                successors[src].add(dst)
            if is_marked:
                marked_vertices.add(dst)
        for origin in sorted(first_hops)[shard::num_shards]:
            distances, frontier, depth = {}, first_hops[origin], 1
            while frontier:
                distances.update(dict.fromkeys(frontier, depth))
                frontier = {
                    dst
                    for src in frontier
                    for dst in successors.get(src, ())
                    if dst not in distances
                }
                depth += 1
            yield from emit_rows(origin, distances, marked_vertices)

    num_shards = F.floor(F.size(F.array_distinct("origin")) / SEARCHES_PER_SHARE) + 1
    return _apply_per_graph(
        edges,
        by,
        ("src", "dst", "origin", "onward", "marked"),
        num_shards,
        run_searches,
        schema,
    )


def _apply_per_graph(
    edges: DataFrame,
    by: Sequence[str],
    fields: Sequence[str],
    num_shards: Column,
    func: Callable[[Iterator[tuple], int, int], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `func(edge_rows, shard, num_shards)` to each shard of each graph, prepending the `by` columns.

    Tasks run only nested functions, which are pickled by value, so executors don't need this package installed.
    """
    keys = list(by)
    num_partitions = get_shuffle_partitions(edges)
    output_schema = StructType(
        [*edges.select(keys).schema, *StructType.fromDDL(schema)]
    ).toNullable()
    row_type = pa.struct(to_arrow_schema(output_schema))

    def generate_rows(batches):
        for batch in batches:
            for row_index, graph in enumerate(
                batch.select([*keys, "share", "shares"]).to_pylist()
            ):
                edge_rows = zip(
                    *(
                        batch[field][row_index].values.to_numpy(zero_copy_only=False)
                        for field in fields
                    )
                )
                key_values = tuple(graph[key] for key in keys)
                yield from (
                    key_values + result
                    for result in func(edge_rows, graph["share"], graph["shares"])
                )

    def generate_batches(batches):
        rows = generate_rows(batches)
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return (
        edges.dropna(subset=["src", "dst"])
        .groupBy(*by)
        .agg(F.collect_list(F.struct(*fields)).alias("links"))
        .select(*by, *(f"links.{field}" for field in fields))
        .withColumn("shares", F.least(num_shards, F.lit(num_partitions)))
        .withColumn("share", F.expr("explode(sequence(0, shares - 1))"))
        .repartition(num_partitions, *by, "share")
        .mapInArrow(generate_batches, output_schema)
    )
