import random
import re
from collections import Counter

import numpy as np
import pytest

from martwatch.llm import queries
from martwatch.llm.quality_rules import classify_quality, compute_text_statistics
from martwatch.llm.weak_supervision import LabelModel, fit_label_model
from tests.comparing import collect_rows
from tests.llm.corpus import (
    documents,
    junk,
    prose,
    uses_python,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_brute_force(spark, capsys):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        " \n",
        "\r\n",
        "#",
        "🦜",
        " ",
        "\x0b",
        "\x1c",
        "<|>",
        " ",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 14)], k=rng.randrange(150)))
        for _ in range(400)
    ]
    texts += [None, "", "a " * 8, "a " * 9, prose(rng, 3_000) * 2]
    stats_df = compute_text_statistics(
        with_conflicting_columns(documents(spark, texts))
    )
    assert not uses_python(stats_df, capsys)
    assert collect_rows(stats_df, *COUNT_COLUMNS) == [
        brute_force_counts(text or "") for text in texts
    ]


@pytest.mark.parametrize("balanced", [False, True])
def test_label_model_recovers_accuracies_without_ground_truth(balanced):
    rng = np.random.default_rng(1)
    sensitivities = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    specificities, positive_share = (
        (sensitivities, 0.5)
        if balanced
        else (np.array([0.6, 0.9, 0.7, 0.95, 0.8]), 0.7)
    )
    true_labels = np.where(rng.random((100_000, 1)) < positive_share, 1, -1)
    is_correct = rng.random((len(true_labels), 5)) < np.where(
        true_labels > 0, sensitivities, specificities
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random(is_correct.shape) < 0.8
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, LabelModel.guess(5, 0.5, 0.7, 0.7), balanced
    )
    fitted_params = [model.positive_share, *model.on_positives, *model.on_negatives]
    assert fitted_params == pytest.approx(
        [positive_share, *sensitivities, *specificities], abs=0.02
    )


@pytest.mark.parametrize("spoiled", [0, 60, 400])
def test_tolerates_single_failed_rule_but_rejects_junk(spark, spoiled):
    rng = random.Random(spoiled)
    repeated_line_text = "\n".join(f"{line}\nOh." for line in prose(rng, 6).split("\n"))
    texts = [
        repeated_line_text,
        *(prose(rng) for _ in range(300)),
        *(junk(rng) for _ in range(spoiled)),
    ]
    results = collect_rows(
        classify_quality(documents(spark, texts)).orderBy("doc_id"), "kept", "votes"
    )
    assert results[0][1]["few_repeated_lines"] == -1
    assert [is_kept for is_kept, _ in results] == [True] * 301 + [False] * spoiled


def test_base_rules_enforce_exact_thresholds(spark):
    def make_text(n_words, n_repeated=0):
        return " ".join(
            [
                *(f"w{index}" for index in range(n_words - n_repeated)),
                *(f"w{n}" for n in range(n_repeated)),
            ]
        )

    texts = [
        make_text(19),
        make_text(20),
        make_text(100, 15),
        make_text(99, 15),
        None,
        "",
        (5, ""),
    ]
    results = collect_rows(
        classify_quality(documents(spark, texts), min_probability=0).orderBy("doc_id"),
        "base_failed",
        "kept",
    )
    assert results == [
        (failed, not failed) for failed in (True, False, False, True, True, True, True)
    ]
    assert classify_quality(documents(spark, [])).count() == 0


def test_job_matches_unseen_sample_labels(spark, data_root):
    classified_df = queries.quality_verdicts(spark, f"{data_root}/sf0.01").filter(
        "NOT base_failed"
    )
    labels_df = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    labeled_rows = collect_rows(
        classified_df.join(labels_df, "doc_id"), "kept", "quality"
    )
    assert np.mean([is_kept == quality for is_kept, quality in labeled_rows]) > 0.99
