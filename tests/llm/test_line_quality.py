import random
from itertools import pairwise, product

import numpy as np
import pytest

from martwatch.llm import queries
from martwatch.llm.crf import fit_crf, compute_marginals
from martwatch.llm.inputs import sample_labelled_docs
from martwatch.llm.line_quality import fit_line_model, score_quality
from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    documents,
    held_out_accuracy,
    junk,
    make_labels,
    prose,
    with_conflicting_columns,
)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    sizes = np.array([5, 1, 2, 7])
    expected = []
    emissions = 3 * rng.standard_normal(sizes.sum())
    transitions = rng.standard_normal((2, 2))
    for chain in np.split(emissions, np.cumsum(sizes)[:-1]):
        labellings = np.array(list(product((0, 1), repeat=len(chain))))
        weights = np.exp(
            [
                chain @ path + sum(transitions[step] for step in pairwise(path))
                for path in labellings
            ]
        )
        expected.extend(weights @ labellings / weights.sum())
    assert compute_marginals(emissions, sizes, transitions) == pytest.approx(expected)


def test_crf_learns_transitions_when_features_are_uninformative():
    labels = np.array(
        [(start + position) % 2 for start in range(100) for position in range(6)]
    )
    features = np.where(np.arange(600) % 6 == 0, 2.0 * labels - 1, 0)[:, None]
    weights, transitions = fit_crf(features, labels, np.full(100, 6), 0.1, 0.1)
    assert compute_marginals(
        features @ weights, np.full(100, 6), transitions
    ) == pytest.approx(labels, abs=0.05)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [doc_id % 4 > 0 for doc_id in range(600)]
    texts = [prose(rng) if is_good else junk(rng) for is_good in labels]
    return fit_line_model(
        documents(spark, [*texts, None, ""]),
        make_labels(spark, [*map(int, labels), 1, 0]),
    )


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(2)
    scored = score_quality(
        documents(
            spark, [generate(rng) for generate in (prose, junk) for _ in range(100)]
        ),
        model,
    )
    assert [score > 0.5 for (score,) in collect_rows(scored, "score")] == [
        True
    ] * 100 + [False] * 100


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(3)
    text = f"{prose(rng)}\n\n{junk(rng)}\n \n{prose(rng)}"
    ((score, line_scores),) = collect_rows(
        score_quality(documents(spark, [text]), model), "score", "line_scores"
    )
    assert [line_score > 0.5 for line_score in line_scores] == [True] * 4 + [
        False
    ] * 4 + [True] * 4
    lengths = [len(line) for line in text.split("\n") if line.strip()]
    assert score == pytest.approx(np.average(line_scores, weights=lengths))


def test_scores_edge_case_rows(spark, model):
    long_text = prose(random.Random(4), 10_000)
    docs = with_conflicting_columns(
        documents(spark, [None, "", " \n ", long_text, long_text, "🦜\0"])
    )
    scores = [score for (score,) in collect_rows(score_quality(docs, model), "score")]
    assert (
        scores[:3] == [0, 0, 0] and scores[3] == scores[4] > 0.9 and 0 <= scores[5] <= 1
    )
    assert score_quality(docs.limit(0), model).count() == 0
    untrained = fit_line_model(docs, make_labels(spark, []))
    assert collect_rows(
        score_quality(documents(spark, ["a\nb"]), untrained), "score"
    ) == [(0.5,)]


def test_training_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")],
    )
    label_rows = [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 2), (9, 1)]
    labels = make_df(spark, "doc_id bigint, label int", label_rows)
    assert_rows_equal(
        collect_rows(sample_labelled_docs(docs, labels, 10), "doc_id", "text", "label"),
        [(1, "a", 1), (2, "", 0)],
    )
    assert sample_labelled_docs(docs, labels, 1).count() == 1


def test_job_is_accurate_on_held_out_fold_without_label_leakage(
    spark, data_root, tmp_path
):
    assert (
        held_out_accuracy(
            spark,
            queries.quality_scores,
            "quality",
            (5, 0),
            f"{data_root}/sf0.01",
            tmp_path,
        )
        > 0.97
    )
