"""Tests for graph traversal and topological ordering, using all-pairs shortest paths as the reference."""

import random
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from martwatch.operators import graph
from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_rows

SCHEMA = "g int, src string, dst string"
VERTICES = "abcdefghijklmnopqr"
STOP_VERTICES = set(VERTICES[::3])


@pytest.fixture
def edges(monkeypatch):
    """A random graph with cycles, duplicates and self-loops, a path reusing its vertex names, and one self-loop."""
    monkeypatch.setattr(graph, "SEARCHES_PER_SHARE", 4)
    rng = random.Random(3)
    random_edges = [(1, *rng.choices(VERTICES, k=2)) for _ in range(30)] + [
        (1, "c", "c")
    ] * 2
    return (
        random_edges + [(2, *edge) for edge in pairwise(VERTICES[:8])] + [(3, "a", "a")]
    )


def shortest_path_lengths(edges, passable=VERTICES):
    """Return the minimum hops for each reachable pair in each graph, using only `passable` intermediate vertices."""
    hops = dict.fromkeys(edges, 1)
    for via, g, src, dst in product(passable, (1, 2, 3), VERTICES, VERTICES):
        if (g, src, via) in hops and (g, via, dst) in hops:
            hops[g, src, dst] = min(
                hops.get((g, src, dst), 99), hops[g, src, via] + hops[g, via, dst]
            )
    return hops


def test_find_reachable_returns_shortest_path_lengths(spark, edges):
    reachable_df = graph.find_reachable(
        make_df(spark, SCHEMA, [*edges, (1, None, "c"), (1, "c", None)]),
        ["g"],
        F.col("src"),
    )
    assert_rows_equal(
        collect_rows(reachable_df),
        [(*pair, hops) for pair, hops in shortest_path_lengths(edges).items()],
    )


def test_find_reachable_respects_start_and_traversal_conditions(spark, edges):
    is_stop = F.col("src").isin(*STOP_VERTICES)
    reachable_df = graph.find_reachable(
        make_df(spark, SCHEMA, edges),
        ["g"],
        F.when(is_stop, F.col("src")),
        onward=~is_stop,
    )
    expected = shortest_path_lengths(edges, passable=set(VERTICES) - STOP_VERTICES)
    assert_rows_equal(
        collect_rows(reachable_df),
        [(*pair, hops) for pair, hops in expected.items() if pair[1] in STOP_VERTICES],
    )


def test_reach_counts_exclude_start_vertex(spark, edges):
    pairs, expected = shortest_path_lengths(edges), []
    for start in {edge[:2] for edge in edges}:
        reachable = {pair[2] for pair in pairs if pair[:2] == start} - {start[1]}
        expected.append((*start, len(reachable), len(reachable & STOP_VERTICES)))
    assert_rows_equal(
        collect_rows(
            graph.reach_counts(
                make_df(spark, SCHEMA, edges), ["g"], F.col("dst").isin(*STOP_VERTICES)
            )
        ),
        expected,
    )


def test_find_reachable_handles_very_long_cycle(spark):
    cycle_df = spark.range(210_000).selectExpr(
        "1 AS g", "string(id) AS src", "string((id + 1) % 210000) AS dst"
    )
    reachable_df = graph.find_reachable(
        cycle_df, ["g"], F.when(F.col("src") == "0", "only")
    )
    assert collect_rows(reachable_df.orderBy("hops"), "vertex", "hops") == [
        (str(n % 210_000), n) for n in range(1, 210_001)
    ]


def test_large_graph_traversal_is_distributed_across_tasks(spark):
    cycles_df = spark.range(210_000).selectExpr(
        "1 AS g", "string(id) AS src", "string(id - id % 7 + (id + 1) % 7) AS dst"
    )
    counts_df = graph.reach_counts(cycles_df, ["g"], F.lit(False)).withColumn(
        "task", F.spark_partition_id()
    )
    ((reached, origin_count, task_count),) = collect_rows(
        counts_df.groupBy("reached").agg(F.count("*"), F.count_distinct("task"))
    )
    assert (reached, origin_count) == (6, 210_000) and task_count > 1


def test_topological_levels_follow_longest_path_and_stop_at_cycles(spark):
    edge_pairs = [
        "ab",
        "bc",
        "ac",
        "ac",
        "cd",
        "de",
        "ed",
        "ef",
        "fg",
        "gg",
        "gh",
        "ah",
    ]
    levels_df = graph.compute_topological_levels(
        make_df(spark, SCHEMA, [*((1, *edge) for edge in edge_pairs), (2, "h", "d")]),
        ["g"],
    )
    buildable = [
        (1, "a", 0, False),
        (1, "b", 1, False),
        (1, "c", 2, False),
        (2, "h", 0, False),
        (2, "d", 1, False),
    ]
    assert_rows_equal(
        collect_rows(levels_df),
        [*buildable, *((1, vertex, None, vertex in "deg") for vertex in "defgh")],
    )


def test_cycle_detection_matches_shortest_path_reference(spark, edges):
    cycle_vertices = {
        pair[:2] for pair in shortest_path_lengths(edges) if pair[1] == pair[2]
    }
    assert (
        set(
            collect_rows(
                graph.compute_topological_levels(
                    make_df(spark, SCHEMA, edges), ["g"]
                ).filter("on_cycle"),
                "g",
                "vertex",
            )
        )
        == cycle_vertices
    )


def test_topological_levels_do_not_hit_recursion_limit(spark):
    chain_df = spark.range(5_000).selectExpr(
        "1 AS g", "string(id) AS src", "string(id + 1) AS dst"
    )
    assert (
        graph.compute_topological_levels(chain_df, ["g"])
        .filter("wave = int(vertex)")
        .count()
        == 5_001
    )


def test_self_loop_counts_toward_in_degree_and_out_degree(spark):
    degrees_df = graph.compute_degrees(
        make_df(spark, SCHEMA, [(1, "a", "a"), (1, "a", "b"), (2, "b", "a")]), ["g"]
    )
    assert_rows_equal(
        collect_rows(degrees_df),
        [(1, "a", 1, 2), (1, "b", 1, 0), (2, "b", 0, 1), (2, "a", 1, 0)],
    )
