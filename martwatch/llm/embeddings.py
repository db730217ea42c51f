"""Exact near-duplicate vector detection using a pigeonhole join on subspaces.

Unit vectors with cosine similarity c have squared distance 2 - 2c. If the dimensions are split into blocks and each
block gets a proportional share of that threshold, every matching pair is within the threshold in at least one block.
A range join per block therefore finds all matches. A fixed random rotation first spreads every direction evenly across
the blocks, which keeps the number of false positives low.

Each range join is partitioned by a grid on the signs of the block's leading coordinates. A vector has one home cell
and is replicated to the higher-numbered cells within range. Cells are split into size-bounded parts, and each pair of
parts forms a tile that a task joins. A tile verifies its candidates against the full vectors. Each pair is counted only
in the first block where it is within range, so the union of the joins needs no shuffle to deduplicate. Tiles return
counts and components, never individual pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwatch.llm.batches import SLICE_SIZE, split_by_size, value_sizes
from martwatch.llm.components import (
    connected_components,
    local_components,
    with_component,
)
from martwatch.operators.execution import materialize
from martwatch.operators.joins import adaptive_join

CELL_VECTORS = 1 << 15
# Target number of coordinate values in each part of a cell. A tile consists of two parts.
PART_VALUES = 1 << 21
# Rounding-error tolerances for the distance thresholds and the single-precision prefilter, respectively.
BUDGET_MARGIN = 1e-9
COARSE_MARGIN = 1e-4
_ROWS_AT_ONCE = 512


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so squares can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )


def _range_join(
    points: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate indices covering all pairs with left < right within the squared-distance threshold."""
    squared_norms = np.square(points).sum(axis=1)
    ones = np.ones(len(points))
    # The dot product of these augmented vectors is the threshold (plus margin) minus the pair's squared distance.
    left_matrix = np.column_stack(
        [2 * points, threshold + COARSE_MARGIN - squared_norms, -ones]
    ).astype(np.float32)
    right_matrix = np.column_stack([points, ones, squared_norms]).astype(np.float32)
    for columns in np.split(right, range(_ROWS_AT_ONCE, len(right), _ROWS_AT_ONCE)):
        preceding_rows = left[left < columns.max(initial=0)]
        right_batch = right_matrix[columns].T
        for rows in np.split(
            preceding_rows, range(_ROWS_AT_ONCE, len(preceding_rows), _ROWS_AT_ONCE)
        ):
            slack = left_matrix[rows] @ right_batch
            if (in_range := slack.max(axis=1, initial=-1) >= 0).any():
                yield rows[in_range], columns[slack[in_range].max(axis=0) >= 0]


@dataclass
class _PigeonholeJoin:
    """Executor-side join logic. Each block's grid uses the signs of up to `levels` coordinates."""

    min_cosine: float
    block_dims: int
    levels: int
    _rotations: dict[int, np.ndarray] = field(default_factory=dict)

    def _blocks(self, matrix: np.ndarray) -> list[tuple[np.ndarray, float]]:
        """Normalize and rotate the vectors, then return each block with its squared-distance threshold."""
        dims = matrix.shape[1]
        if dims not in self._rotations:
            q, r = np.linalg.qr(
                np.random.RandomState(dims).standard_normal((dims, dims))
            )
            self._rotations[dims] = q * np.sign(r.diagonal())
        rotated = (
            matrix
            / np.linalg.norm(matrix, axis=1, keepdims=True)
            @ self._rotations[dims]
        )
        blocks = np.array_split(rotated, math.ceil(dims / self.block_dims), axis=1)
        return [
            (block, (2 - 2 * self.min_cosine) * block.shape[1] / dims + BUDGET_MARGIN)
            for block in blocks
        ]

    def _cells(
        self, points: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign points to grid cells, returning row indices, cell IDs and home-cell flags."""
        levels = min(self.levels, points.shape[1])
        home_cells = (points[:, :levels] > 0) @ (1 << np.arange(levels))
        rows = np.arange(len(points))
        cells = home_cells
        sq_dists = np.zeros(len(points))
        for level in range(levels):
            neighbor_sq_dists = sq_dists + np.square(points[rows, level])
            in_range = neighbor_sq_dists <= threshold + BUDGET_MARGIN
            rows = np.append(rows, rows[in_range])
            sq_dists = np.append(sq_dists, neighbor_sq_dists[in_range])
            cells = np.append(cells, cells[in_range] ^ (1 << level))
        rows, cells = rows[cells >= home_cells[rows]], cells[cells >= home_cells[rows]]
        return rows, cells, cells == home_cells[rows]

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the grid cell assignments for every vector in every block."""
        for batch in batches:
            lengths = value_sizes(batch["embedding"])
            for dims in np.unique(lengths):
                same_dim_batch = batch.filter(lengths == dims)
                for span in split_by_size(
                    np.full(len(same_dim_batch), dims + (1 << self.levels)), SLICE_SIZE
                ):
                    chunk = same_dim_batch.slice(*span)
                    for block, (points, threshold) in enumerate(
                        self._blocks(_to_scaled_matrix(chunk["embedding"]))
                    ):
                        rows, cells, is_home_cell = self._cells(points, threshold)
                        grid_keys = {
                            "dims": np.full(len(rows), dims),
                            "block": np.full(len(rows), block),
                            "cell": cells,
                        }
                        yield pa.record_batch(
                            {
                                "node": chunk["node"].take(rows),
                                **grid_keys,
                                "at_home": is_home_cell,
                            }
                        )

    def _links(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices for the verified pairs assigned to this tile."""
        tile_block, first_part, second_part = (
            tile[name][0].as_py() for name in ("block", "first", "second")
        )
        matrix = _to_scaled_matrix(tile["embedding"].combine_chunks())
        parts = tile["part"].to_numpy()
        norms = np.linalg.norm(matrix, axis=1)
        blocks = self._blocks(matrix)[: tile_block + 1]
        left = np.flatnonzero(parts == first_part)
        right = np.flatnonzero(parts == second_part)
        for rows, columns in _range_join(blocks[-1][0], left, right, blocks[-1][1]):
            cosines = (
                matrix[rows] @ matrix[columns].T / np.outer(norms[rows], norms[columns])
            )
            is_match = (cosines >= self.min_cosine) & (rows[:, None] < columns)
            for block, (points, threshold) in enumerate(blocks):
                is_match &= (
                    _squared_distances(points[rows], points[columns]) <= threshold
                ) == (block == tile_block)
            row_idx, col_idx = np.nonzero(is_match)
            yield rows[row_idx], columns[col_idx]

    def join(self, tile: pa.Table) -> pa.Table:
        """Return each matched vector in the tile with its tile-local neighbor count and component."""
        tile = tile.sort_by("part")
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        degrees = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for src, dst in self._links(tile):
            np.add.at(degrees, src, copies[dst])
            np.add.at(degrees, dst, copies[src])
            if (needs_merge := roots[src] != roots[dst]).any():
                old_roots, new_roots = local_components(
                    roots[src[needs_merge]], roots[dst[needs_merge]]
                )
                roots[old_roots] = new_roots
                roots = roots[roots]
        min_node_ids = nodes.copy()
        np.minimum.at(min_node_ids, roots, nodes)
        return pa.table(
            {"node": nodes, "root": min_node_ids[roots], "links": degrees}
        ).filter(degrees > 0)


def _assign_tiles(cells_df: DataFrame) -> DataFrame:
    """Collect the `tiles` for each vector. A cell's home vectors are hashed to its first parts, replicas to the rest."""
    keys = ["dims", "block", "cell"]
    sizes_df = cells_df.groupBy(*keys).agg(
        F.ceil(F.count_if("at_home") * F.col("dims") / PART_VALUES).alias("home_parts"),
        F.ceil(F.count_if(~F.col("at_home")) * F.col("dims") / PART_VALUES).alias(
            "visiting_parts"
        ),
    )
    part = "if(at_home, pmod(xxhash64(node), home_parts), home_parts + pmod(xxhash64(node), visiting_parts)) AS part"
    other = (
        "explode(sequence(0, home_parts + if(at_home, visiting_parts, 0) - 1)) AS other"
    )
    tile = F.struct(
        *keys,
        F.least("part", "other").alias("first"),
        F.greatest("part", "other").alias("second"),
        "part",
    )
    df = adaptive_join(
        cells_df, sizes_df.filter("home_parts > 0"), keys, "inner"
    ).selectExpr("node", *keys, part, other)
    return df.groupBy("node").agg(F.collect_list(tile).alias("tiles"))


def find_near_duplicate_vectors(
    df: DataFrame, min_cosine: float = 0.9, block_dims: int = 16
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `vec_id`, `n_links`, `component_id` and `kept` for each vector.

    Two vectors match if the double-precision cosine similarity of their `embedding` values is at least `min_cosine`.
    The search is exact. `n_links` is a vector's number of direct matches, `component_id` is the smallest ID in its
    connected component, and `kept` flags the vector with that ID. Vectors that are null, empty, all zeros or contain
    null or non-finite values never match, nor do vectors of different lengths. Duplicate rows are counted once, rows
    with a null ID are dropped, and other columns are ignored.
    """
    embedding = F.col("embedding")
    is_valid = F.forall(embedding, lambda x: F.abs(x) < math.inf) & F.exists(
        embedding, lambda x: x != 0
    )
    vectors_df = df.select(
        F.col("vec_id").cast("bigint"), F.when(is_valid, embedding).alias("embedding")
    )
    vectors_df = vectors_df.dropna(subset="vec_id").distinct()
    unique_df = materialize(
        vectors_df.dropna()
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    joiner = _PigeonholeJoin(
        min_cosine,
        block_dims,
        min((unique_df.count() // CELL_VECTORS).bit_length(), block_dims),
    )
    cells_df = unique_df.mapInArrow(
        joiner.place,
        "node bigint, dims bigint, block bigint, cell bigint, at_home boolean",
    )
    matches_df = materialize(
        unique_df.join(_assign_tiles(cells_df), "node")
        .select(F.inline("tiles"), "node", "copies", "embedding")
        .groupBy("dims", "block", "cell", "first", "second")
        .applyInArrow(
            lambda tile: joiner.join(tile), "node bigint, root bigint, links bigint"
        )
    )
    components_df = with_component(
        unique_df, connected_components(matches_df.select("node", "root")), "node"
    ).join(
        matches_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    component_id = F.coalesce("component", "vec_id")
    return adaptive_join(vectors_df, components_df, ["embedding"]).select(
        "vec_id",
        F.expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )
