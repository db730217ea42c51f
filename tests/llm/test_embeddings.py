import math

import numpy as np
import pytest

from martwatch.llm import embeddings, queries
from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_clusters(vectors, min_cosine):
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= min_cosine
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, root == vec_id)
        for vec_id, root in roots.items()
    ]


@pytest.mark.parametrize(
    ("dims", "block_dims", "min_cosine"), [(64, 16, 0.9), (10, 4, 0.9), (24, 16, 0.5)]
)
def test_finds_each_similar_pair_once_across_cells_and_partitions(
    spark, monkeypatch, dims, block_dims, min_cosine
):
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 100)
    monkeypatch.setattr(embeddings, "PART_VALUES", 200 * dims)
    monkeypatch.setattr(embeddings, "_ROWS_AT_ONCE", 64)
    rng = np.random.default_rng(dims)
    base = rng.standard_normal((400, dims))
    near_threshold = base + 0.48 * rng.standard_normal(base.shape)
    dense_cluster = base[0] + 0.3 * rng.standard_normal((300, dims))
    vectors = rng.permutation(
        np.vstack([base, near_threshold, dense_cluster, [base[1]] * 200, 7 * base[:20]])
    )
    result = embeddings.find_near_duplicate_vectors(
        make_df(spark, SCHEMA, enumerate(vectors.tolist())), min_cosine, block_dims
    )
    assert_rows_equal(collect_rows(result), brute_force_clusters(vectors, min_cosine))


def test_invalid_vectors_have_no_matches_and_threshold_is_exact(spark):
    def make_unit_vector(cosine, sign):
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 0.0],
    ] * 2
    valid = [
        [1e300, 0.0],
        [1e-300, 0.0],
        make_unit_vector(0.9 + 1e-12, 1),
        make_unit_vector(0.9 - 1e-12, -1),
        [1.0, 0.0, 0.0],
    ]
    rows = [*enumerate(valid + invalid), (1, valid[1]), (5, None), (None, valid[0])]
    result = embeddings.find_near_duplicate_vectors(
        with_conflicting_columns(make_df(spark, SCHEMA, rows))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(3, 17)]
    assert_rows_equal(
        collect_rows(result),
        [(0, 2, 0, True), (1, 2, 0, False), (2, 2, 0, False), *singletons],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        embeddings.find_near_duplicate_vectors(make_df(spark, SCHEMA, [])).count() == 0
    )


def test_job_returns_one_row_per_sample_vector(spark, data_root):
    result = queries.near_duplicate_embeddings(spark, f"{data_root}/sf0.001")
    assert (
        result.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert (
        result.count()
        == spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").count()
    )
