import random
import re
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwatch.llm import minhash, overlaps, queries
from martwatch.llm.components import connected_components
from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    documents,
    reference_connected_components,
    with_conflicting_columns,
    generate_words,
)


def brute_force_clusters(texts):
    def extract_shingles(text):
        tokens = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        return {
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        } - {()}

    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts}
    pair_overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pair_overlaps
        if overlap and 100 * overlap >= 75 * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, _ in texts
    ]


def replace_random_words(rng, words, num_edits):
    positions = rng.sample(range(len(words)), num_edits)
    return " ".join(
        f"edit{rng.random()}" if position in positions else word
        for position, word in enumerate(words)
    )


@pytest.fixture
def many_tasks(sql_conf):
    sql_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sql_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})


def test_connected_components_of_chain_star_and_random_graphs(spark, many_tasks):
    rng = random.Random(1)
    chain = rng.sample(range(-300, 0), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, n) for n in range(200)),
        (7, 7),
        (999, 999),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ] * 2
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert_rows_equal(
        collect_rows(result),
        [(node, root) for node, root in expected.items() if node != root],
    )


def test_dense_regions_are_paired_at_greater_depth_than_sparse_regions():
    dense_region = [
        (1, prefix << 48 | suffix) for prefix in (1, 2) for suffix in range(3)
    ]
    regions, branches = zip(
        *[(0, 0), *dense_region, (2, 0), (3, 1 << 48), (3, 2 << 48), (3, 3 << 48)]
    )
    forest = pa.record_batch(
        {"region": regions, "branch": branches, "doc_id": range(len(regions))}
    )
    pairs = collect_rows(
        pa.Table.from_batches(minhash._pair_neighbours([forest])),
        "doc_id",
        "neighbour",
        "depth",
    )
    leaf_pairs = [
        (*pair, 7) for leaf in ((1, 2, 3), (4, 5, 6)) for pair in combinations(leaf, 2)
    ]
    assert_rows_equal(
        [row for row in pairs if row[2]],
        [*leaf_pairs, (3, 4, 4), (8, 9, 4), (8, 10, 4), (9, 10, 4)],
    )


def test_large_group_near_similarity_threshold_matches_brute_force(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(overlaps, "BLOCK_SHINGLES", 16 * overlaps.MIN_DOC_SHINGLES)
    monkeypatch.setattr(overlaps, "FEW_BLOCKS", 2)
    monkeypatch.setattr(minhash, "MAX_BROADCAST_IDS", 0)
    rng = random.Random(2)
    base_words = generate_words(rng, 150)
    passage = " ".join(generate_words(rng, 80))
    texts = [
        replace_random_words(rng, base_words, rng.randint(3, 4)) for _ in range(300)
    ]
    texts += [
        f"{passage} {' '.join(generate_words(rng, rng.randint(8, 60)))}"
        for _ in range(60)
    ]
    texts = list(enumerate(texts + [texts[5]] * 200))
    expected = brute_force_clusters(texts)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 330
    assert_rows_equal(
        collect_rows(minhash.near_duplicates(documents(spark, texts))), expected
    )


def test_handles_threshold_boundaries_transitive_matches_and_edge_case_texts(spark):
    rng = random.Random(3)
    unique_words = [f"w{index}" for index in range(300)]
    long_doc_words = generate_words(rng, 60_000)
    texts = [
        None,
        None,
        "",
        " \n\t",
        "One",
        "one\x0b",
        "É",
        "é",
        "a b",
        "a b",
        "a b c d",
        "a b c d e",
        "x " * 9,
    ]
    texts += [
        " ".join(unique_words[:79]),
        " ".join(unique_words[:104]),
        " ".join(unique_words[150:228]),
        " ".join(unique_words[150:254]),
    ]
    texts += [
        " ".join(long_doc_words[start : start + 104]) for start in range(0, 100, 10)
    ]
    texts += [
        " ".join(long_doc_words),
        replace_random_words(rng, long_doc_words, 500),
        "x " * 90,
    ]
    texts = [(-(2**40) * index, text) for index, text in enumerate(texts)]
    texts += texts[3:6]
    result = minhash.near_duplicates(
        with_conflicting_columns(documents(spark, [*texts, (None, "no id")]))
    )
    assert_rows_equal(collect_rows(result), brute_force_clusters(texts))


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    texts = [
        (3, "a b"),
        (1, "A  b"),
        (1, "A  b"),
        (2, None),
        (4, None),
        (5, "other"),
        (None, "a b"),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    deduplicated = minhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        collect_rows(deduplicated, "doc_id", "text", "kept"),
        [(*text, "kept") for text in texts[2:]],
    )


def test_job_matches_brute_force_on_sample_data(spark, data_root):
    texts = collect_rows(
        pq.read_table(f"{data_root}/sf0.01/documents.parquet"), "doc_id", "text"
    )
    assert_rows_equal(
        collect_rows(queries.near_duplicate_documents(spark, f"{data_root}/sf0.01")),
        brute_force_clusters(texts),
    )
