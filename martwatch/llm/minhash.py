"""Near-duplicate detection using an LSH forest of MinHash signatures.

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. Each tree sorts the representatives by its own band of the signature, so documents with a long common prefix are
   adjacent. Documents that share the first ROOT_DEPTH values form a region (an LSH bucket).
3. Each region is split by longer prefixes into leaves of at most MAX_LEAF_DOCS documents. Documents in the same leaf,
   and adjacent documents, are candidate pairs. Each document's top candidates are verified on the full shingle sets.
4. This connects almost all near-duplicates. Regions that still contain several connected components are resolved
   exactly, so candidate selection loses no links within a region.

A pair with similarity s shares no region with probability (1 - s^4)^num_trees: with 24 trees, 1 in 9,000 at 0.75 and
1 in 300,000 at 0.8. The forest is range-partitioned, so a region of any size is spread over as many tasks as needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from martwatch.llm.batches import sizes_to_offsets, with_computed_columns
from martwatch.llm.columns import pack_passthrough_columns
from martwatch.llm.components import connected_components, with_component
from martwatch.llm.overlaps import is_similar, merge_region_components
from martwatch.llm.shingles import (
    generate_permutations,
    shingle_sets,
    minhash_signature,
)
from martwatch.operators.execution import materialize
from martwatch.operators.joins import adaptive_join
from martwatch.operators.rows import top_n_per_group

# Each tree uses eight 16-bit signature values, packed into two 64-bit integers: `region` and `branch`.
ROOT_DEPTH = 4
FULL_DEPTH = 8
MAX_LEAF_DOCS = 4
NUM_INITIAL_CANDIDATES = 2
# Id lists larger than this are shuffled instead of broadcast.
MAX_BROADCAST_IDS = 1_000_000


def _compute_sketches(docs_df: DataFrame, width: int, num_trees: int) -> DataFrame:
    """Compute each document's shingle count, shingle set digest and path through each tree."""
    permutations = generate_permutations(num_trees * FULL_DEPTH)

    def compute_batch(texts: pa.Array) -> list[pa.Array]:
        doc_shingles = list(shingle_sets(texts, width))
        paths = np.concatenate(
            [minhash_signature(shingles, permutations) for shingles in doc_shingles]
        ).view(np.int64)
        return [
            pa.array(map(len, doc_shingles), pa.int64()),
            pa.array(
                [xxh3_128_digest(shingles) for shingles in doc_shingles], pa.binary()
            ),
            pa.ListArray.from_arrays(
                np.arange(len(doc_shingles) + 1, dtype=np.int32) * 2 * num_trees, paths
            ),
        ]

    return with_computed_columns(
        docs_df,
        "text",
        compute_batch,
        "n_shingles bigint, digest binary, paths array<bigint>",
    ).drop("text")


def _compute_shingle_sets(docs_df: DataFrame, width: int) -> DataFrame:
    def compute_batch(texts: pa.Array) -> list[pa.Array]:
        doc_shingles = list(shingle_sets(texts, width))
        return [
            pa.ListArray.from_arrays(
                pa.array(sizes_to_offsets(list(map(len, doc_shingles))), pa.int32()),
                np.concatenate(doc_shingles),
            )
        ]

    return (
        with_computed_columns(docs_df, "text", compute_batch, "shingles array<bigint>")
        .drop("text")
        .filter("size(shingles) > 0")
    )


def _leaf_depths(prefix_lengths: np.ndarray) -> np.ndarray:
    """Return the minimum depth at which each sorted row's node has at most MAX_LEAF_DOCS documents.

    `prefix_lengths` holds the common prefix length of each row and the next.
    """
    depths = np.full(len(prefix_lengths), FULL_DEPTH + 1)
    for depth in range(FULL_DEPTH, ROOT_DEPTH - 1, -1):
        node_ids = sizes_to_offsets(prefix_lengths[:-1] < depth)
        depths[np.bincount(node_ids)[node_ids] <= MAX_LEAF_DOCS] = depth
    return depths


def _pair_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each sorted row with the candidates `step` rows ahead, with their common prefix length as `depth`.

    Step 1 emits every row that may share its region, with depth 0 if the next row is in another region. The first and
    last rows of a batch are always emitted, since their region may continue in another batch or task.
    """
    for batch in filter(len, batches):
        regions, branches, ids = (
            batch[name].to_numpy() for name in ("region", "branch", "doc_id")
        )
        branch_xor = branches[1:] ^ branches[:-1]
        branch_prefix_lengths = sum(branch_xor >> bits == 0 for bits in (48, 32, 16, 0))
        prefix_lengths = adjacent_prefix_lengths = np.append(
            np.where(
                regions[1:] == regions[:-1], ROOT_DEPTH + branch_prefix_lengths, 0
            ),
            0,
        )
        leaf_depths = _leaf_depths(adjacent_prefix_lengths)
        emit_mask = adjacent_prefix_lengths + np.roll(adjacent_prefix_lengths, 1) > 0
        emit_mask[[0, -1]] = True
        for step in range(1, MAX_LEAF_DOCS):
            columns = {
                "region": regions,
                "doc_id": ids,
                "neighbour": np.roll(ids, -step),
                "depth": prefix_lengths,
            }
            yield pa.record_batch({**columns, "step": np.full(len(ids), step)}).filter(
                emit_mask
            )
            prefix_lengths = np.minimum(
                prefix_lengths, np.roll(adjacent_prefix_lengths, -step)
            )
            emit_mask = prefix_lengths >= leaf_depths


def _build_lsh_forest(representatives_df: DataFrame, num_trees: int) -> DataFrame:
    paths_expr = f"transform(sequence(0, {num_trees - 1}), t -> struct(paths[2 * t] ^ t AS region, paths[2 * t + 1] AS branch))"
    sorted_df = representatives_df.selectExpr(
        f"inline({paths_expr})", "doc_id"
    ).orderBy("region", "branch", "doc_id")
    return sorted_df.mapInArrow(
        _pair_neighbours,
        "region bigint, doc_id bigint, neighbour bigint, depth bigint, step bigint",
    )


def _verify_initial_candidates(
    neighbours_df: DataFrame, shingles_df: DataFrame, min_similarity_pct: int
) -> DataFrame:
    """Return the top candidate pairs that meet the Jaccard similarity threshold.

    Each document's candidates with smaller ids are ranked by common prefix length, summed over all trees.
    """
    pair_cols = F.greatest("doc_id", "neighbour").alias("later"), F.least(
        "doc_id", "neighbour"
    ).alias("earlier")
    candidates_df = (
        neighbours_df.filter("depth > 0")
        .groupBy(*pair_cols)
        .agg(F.sum("depth").alias("depth"))
    )
    top_candidates_df = top_n_per_group(
        candidates_df, ["later"], [F.desc("depth"), "earlier"], NUM_INITIAL_CANDIDATES
    )
    pairs_df = top_candidates_df.join(
        shingles_df.toDF("earlier", "earlier_set"), "earlier"
    ).join(shingles_df.toDF("later", "later_set"), "later")
    intersection_size = F.size(F.array_intersect("later_set", "earlier_set")).cast(
        "bigint"
    )
    total_size = (F.size("later_set") + F.size("earlier_set")).cast("bigint")
    return pairs_df.filter(
        is_similar(intersection_size, total_size, min_similarity_pct)
    ).select("later", "earlier")


def _filter_by_ids(docs_df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter documents by id. The ids are counted and, if few enough, broadcast to avoid shuffling document text."""
    ids = materialize(ids.select("doc_id").distinct())
    return docs_df.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", how
    )


def near_duplicates(
    docs_df: DataFrame,
    min_similarity_pct: int = 75,
    width: int = 5,
    num_trees: int = 24,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    Two documents are linked if their sets of `width`-word shingles have a Jaccard similarity of at least
    `min_similarity_pct` percent. `component_id` is the smallest id in the connected component, and `kept` is true for
    that document. Text that is null or has no words has no shingles and no links. Duplicate rows each produce an output
    row and share a component. Rows with a null id are dropped, and other columns are ignored.
    """
    docs_df = docs_df.select(F.col("doc_id").cast("bigint"), "text").dropna(
        subset="doc_id"
    )
    sketches_df = materialize(_compute_sketches(docs_df, width, num_trees))
    grouped_by_digest = sketches_df.filter("n_shingles > 0").groupBy("digest")
    min_doc_id = F.min("doc_id").alias("doc_id")
    neighbours_df = materialize(
        _build_lsh_forest(
            grouped_by_digest.agg(min_doc_id, F.first("paths").alias("paths")),
            num_trees,
        )
    )
    region_members_df = neighbours_df.filter("step = 1").select("region", "doc_id")
    shingles_df = materialize(
        _compute_shingle_sets(
            _filter_by_ids(docs_df, region_members_df, "left_semi"), width
        ).distinct()
    )
    components = connected_components(
        _verify_initial_candidates(neighbours_df, shingles_df, min_similarity_pct)
    )
    components = merge_region_components(
        region_members_df, shingles_df, components, min_similarity_pct
    )
    digest_components_df = with_component(
        grouped_by_digest.agg(min_doc_id), components, "doc_id"
    ).drop("doc_id")
    component_id = F.coalesce("component", "doc_id")
    return adaptive_join(sketches_df, digest_components_df, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, min_similarity_pct: int = 75, width: int = 5
) -> DataFrame:
    """Return the documents that `near_duplicates` marks as `kept`, with all their columns.

    Rows sharing an id are deduplicated to the one whose text sorts first. Rows with a null id pass through unchanged.
    """
    grouped_by_id = near_duplicates(docs_df, min_similarity_pct, width).groupBy(
        "doc_id"
    )
    dedup_status_df = grouped_by_id.agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids_df = materialize(dedup_status_df.filter("NOT kept OR rows > 1"))
    packed_df = docs_df.select("doc_id", pack_passthrough_columns(docs_df))
    passthrough_df = _filter_by_ids(packed_df, duplicate_ids_df, "left_anti").select(
        "row.*"
    )
    if duplicate_ids_df.filter("kept").isEmpty():
        return passthrough_df
    duplicate_rows_df = _filter_by_ids(
        packed_df, duplicate_ids_df.filter("kept"), "left_semi"
    )
    return passthrough_df.union(
        top_n_per_group(
            duplicate_rows_df, ["doc_id"], ["row.text", F.to_json("row")], 1
        ).select("row.*")
    )
