"""Find all missing edges within regions of similar documents, without enumerating document pairs.

Only documents in different components need comparing, and only on shingles that occur in more than one component.
Documents that share only boilerplate have too few of those to match and are pruned. The rest are grouped by
overlapping regions (the `crowd` column). In each group, documents outside the largest component are compared with all
documents in block-by-block tiles, and each task returns only the spanning edges of its matches.
"""

from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwatch.llm.batches import value_sizes
from martwatch.llm.components import (
    COMPONENT_EDGE_SCHEMA,
    connected_components,
    build_spanning_edges,
    with_component,
)
from martwatch.operators.execution import materialize
from martwatch.operators.joins import adaptive_join

Counts = TypeVar("Counts", Column, np.ndarray)

# Approximate number of shingles per block, with each document counting as at least MIN_DOC_SHINGLES.
BLOCK_SHINGLES = 1 << 18
MIN_DOC_SHINGLES = 1 << 8
# Groups with more blocks are first compared against one block, which leaves little outside the largest component.
FEW_BLOCKS = 8
_COLUMN_BATCH_SIZE = 2048


def is_similar(overlap: Counts, total_size: Counts, min_percent: int) -> Counts:
    """Check whether two sets whose sizes sum to `total_size` have a Jaccard similarity of at least `min_percent`."""
    return (100 + min_percent) * overlap >= min_percent * total_size


def _filter_multi_component_regions(members: DataFrame) -> DataFrame:
    """Keep members of regions with multiple components, adding the region's minimum component ID as `lowest`."""
    bounds = members.groupBy("region").agg(
        F.min("component").alias("lowest"), F.max("component").alias("highest")
    )
    return adaptive_join(
        members, bounds.filter("lowest < highest").drop("highest"), ["region"], "inner"
    )


def _prune_by_overlap(docs: DataFrame, min_percent: int) -> DataFrame:
    """Keep documents with enough cross-component overlap, with their original `size` and only the shared `shingles`."""
    size = F.size("shingles").cast("bigint").alias("size")
    doc_shingles = docs.select("doc_id", "component", size, "shingles").withColumn(
        "shingles", F.explode("shingles")
    )
    shared_shingles = (
        doc_shingles.groupBy("shingles")
        .agg((F.min("component") < F.max("component")).alias("common"))
        .filter("common")
    )
    return (
        adaptive_join(doc_shingles, shared_shingles, ["shingles"], "left_semi")
        .groupBy("doc_id", "component", "size")
        .agg(F.collect_set("shingles").alias("shingles"))
        .filter(100 * F.size("shingles").cast("bigint") >= min_percent * F.col("size"))
    )


def _build_incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, height: int, start_col: int, width: int
) -> np.ndarray:
    matrix = np.zeros((height, width), np.float32)
    in_batch = (columns >= start_col) & (columns < start_col + width)
    matrix[rows[in_batch], columns[in_batch] - start_col] = 1
    return matrix


def _find_tile_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    """Find a tile's spanning edges, computing all probe-target overlaps as a product of incidence matrices."""
    is_probe, sizes, components = (
        tile[name].to_numpy() for name in ("is_probe", "size", "component")
    )
    shingle_sets = tile["shingles"].combine_chunks()
    shingles, rows = shingle_sets.flatten().to_numpy(), np.repeat(
        np.arange(len(shingle_sets)), value_sizes(shingle_sets)
    )
    distinct, columns = np.unique(shingles, return_inverse=True)
    side_masks = (
        np.bincount(columns[is_probe[rows] == side], minlength=len(distinct)) > 0
        for side in (True, False)
    )
    is_shared = np.logical_and(*side_masks)
    rows, columns = (
        rows[is_shared[columns]],
        (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]],
    )
    overlaps = np.zeros((is_probe.sum(), (~is_probe).sum()), np.int64)
    for start_col in range(0, is_shared.sum(), _COLUMN_BATCH_SIZE):
        matrix = _build_incidence_matrix(
            rows,
            columns,
            len(shingle_sets),
            start_col,
            min(_COLUMN_BATCH_SIZE, is_shared.sum() - start_col),
        )
        overlaps += (matrix[is_probe] @ matrix[~is_probe].T).astype(np.int64)
    probes, targets = np.nonzero(
        is_similar(overlaps, sizes[is_probe, None] + sizes[~is_probe], min_percent)
    )
    return build_spanning_edges(
        components[is_probe][probes], components[~is_probe][targets]
    )


def _plan_group_tiles(docs: DataFrame) -> DataFrame:
    """Compute each group's largest component (`core`), minimum set size, and target and probe block counts."""
    load = F.sum(F.greatest(F.size("shingles"), F.lit(MIN_DOC_SHINGLES))).alias("load")
    return (
        docs.groupBy("crowd", "component")
        .agg(load, F.min("size").alias("smallest"))
        .groupBy("crowd")
        .agg(
            F.max_by("component", F.struct("load", "component")).alias("core"),
            F.min("smallest").alias("smallest"),
            F.ceil(F.sum("load") / BLOCK_SHINGLES).alias("target_blocks"),
            F.ceil((F.sum("load") - F.max("load")) / BLOCK_SHINGLES).alias(
                "probe_blocks"
            ),
        )
        .filter("probe_blocks > 0")
    )


def _assign_tiles(docs: DataFrame, plans: DataFrame, min_percent: int) -> DataFrame:
    """Replicate each document to its tiles as a target and, unless it is in the largest component, as a probe."""

    def build_tile(probe_block: Column, target_block: Column, is_probe: bool) -> Column:
        return F.struct(
            probe_block.alias("probes"),
            target_block.alias("targets"),
            F.lit(is_probe).alias("is_probe"),
        )

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), count_col)

    def list_blocks(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    target_tiles = F.transform(
        list_blocks("probe_blocks"),
        lambda block: build_tile(block, hash_to_block("target_blocks"), False),
    )
    probe_tiles = F.transform(
        list_blocks("target_blocks"),
        lambda block: build_tile(hash_to_block("probe_blocks"), block, True),
    )
    tiles = F.when(F.col("component") == F.col("core"), target_tiles).otherwise(
        F.concat(target_tiles, probe_tiles)
    )
    return (
        adaptive_join(docs, plans, ["crowd"], "inner")
        .filter(
            is_similar(
                F.size("shingles").cast("bigint"),
                F.col("size") + F.col("smallest"),
                min_percent,
            )
        )
        .select("crowd", F.inline(tiles), "component", "size", "shingles")
    )


def _merge_tile_edges(
    tiles: DataFrame, components: DataFrame, min_percent: int
) -> DataFrame:
    grouped = tiles.groupBy("crowd", "probes", "targets")
    edges = materialize(
        grouped.applyInArrow(
            lambda tile: _find_tile_edges(tile, min_percent), COMPONENT_EDGE_SCHEMA
        )
    )
    return (
        components if edges.isEmpty() else connected_components(components.union(edges))
    )


def merge_region_components(
    members: DataFrame, shingle_sets: DataFrame, components: DataFrame, min_percent: int
) -> DataFrame:
    """Merge `components` so that every pair of similar documents in the same `region` is connected."""
    members = materialize(
        _filter_multi_component_regions(
            with_component(members, components, "doc_id")
        ).drop("lowest")
    )
    candidates = materialize(
        _prune_by_overlap(
            shingle_sets.join(members.drop("region").distinct(), "doc_id"), min_percent
        )
    )
    members = materialize(
        _filter_multi_component_regions(members.join(candidates, "doc_id", "left_semi"))
        .drop("region")
        .distinct()
    )
    if members.isEmpty():
        return components
    groups = with_component(
        members,
        connected_components(members.select("component", "lowest").distinct()),
        "lowest",
    )
    docs = materialize(
        candidates.join(
            groups.select("doc_id", F.col("component").alias("crowd")).distinct(),
            "doc_id",
        )
    )
    large_plans = _plan_group_tiles(docs).filter(F.col("target_blocks") > FEW_BLOCKS)
    if not large_plans.isEmpty():
        components = _merge_tile_edges(
            _assign_tiles(docs, large_plans, min_percent).filter("targets = 0"),
            components,
            min_percent,
        )
        docs = materialize(with_component(docs, components, "doc_id"))
    return _merge_tile_edges(
        _assign_tiles(docs, _plan_group_tiles(docs), min_percent),
        components,
        min_percent,
    )
