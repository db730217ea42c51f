"""Classify document quality using weak supervision over heuristic rules and built-in Spark functions.

Requiring every rule to pass drops good documents that fail just one. Instead, each rule votes good or bad or abstains,
expectation-maximisation estimates each rule's accuracy over the whole corpus, and documents are classified by their
posterior probability of being good.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwatch.llm.columns import bind_once
from martwatch.llm.weak_supervision import LabelModel, fit_label_model, vote
from martwatch.operators.execution import materialize

# These are Java regexes, where whitespace means the space and the characters from tab to carriage return.
WORD = r"\S+"
PLAIN_WORD = r"(?<!\S)[\p{Ps}\p{Pi}\x22'¿¡]?\p{L}[\p{L}\p{M}'’-]*+[\p{Pe}\p{Pf}\x22]?[.,;:!?]?(?!\S)"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def _window_hashes(word_hashes: Column) -> Column:
    """Hash each sliding window of word hashes. Each step merges two adjacent windows into one of twice the width."""

    def merge_windows(hashes: Column, width: int) -> Column:
        next_hashes = F.slice(hashes, width + 1, F.size(hashes))
        return F.transform(
            next_hashes,
            lambda next_hash, i: hashes[i].bitwiseXOR(F.shiftleft(next_hash, width)),
        )

    for step in range(WINDOW_WORDS.bit_length() - 1):
        word_hashes = bind_once(word_hashes, partial(merge_windows, width=1 << step))
    return word_hashes


def _count_repeated_words(words: Column, word_hashes: Column) -> Column:
    """Count the words covered by duplicate n-grams. The sort is skipped when all n-gram hashes are distinct."""
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, WINDOW_WORDS), " ").alias("text"),
            start.alias("first"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (F.get(sorted_ngrams, i - 1)["text"] == ngram["text"]) | (
                F.get(sorted_ngrams, i + 1)["text"] == ngram["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["first"])

    def count_covered_words(positions: Column) -> Column:
        new_word_counts = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)

    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(
            F.size(F.array_distinct(_window_hashes(word_hashes)))
            == F.size(words) - WINDOW_WORDS + 1,
            0,
        )
        .otherwise(
            bind_once(
                bind_once(
                    F.sort_array(F.transform(starts, build_ngram)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the counts the rules use, computed over the full `text`. All are 0 for null or empty text."""
    text, words, word_hashes, lines = map(F.col, ("text", "words", "codes", "lines"))

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matches(SYMBOL),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, word_hashes),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(word_hashes)),
        "n_doubled_words": F.size(
            F.filter(
                word_hashes, lambda word_hash, i: word_hash == F.get(word_hashes, i + 1)
            )
        ),
        "n_plain_words": count_matches(PLAIN_WORD),
        "n_short_words": count_matches(r"(?<!\S)\p{L}{1,3}+[.,]?(?!\S)"),
        "n_shouted_words": count_matches(r"\p{Lu}{2,}+"),
        "n_sign_runs": count_matches(r"[!?#*$%&|<>=~^_+]{2,}+"),
    }
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", F.regexp_extract_all(text, F.lit(WORD), 0))
        .withColumn("codes", F.transform(words, lambda word: F.xxhash64(word)))
        .withColumn(
            "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        )
        .select(
            "doc_id",
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )
    )


def rule_votes() -> dict[str, Column]:
    """Return each rule's vote on the output of `compute_text_statistics`.

    A rule abstains between its thresholds and on text with no words.
    """
    n_words = F.col("n_words")

    def vote_on_ratio(
        count_col: str,
        good_threshold: float,
        bad_threshold: float,
        total_col: str = "n_words",
    ) -> Column:
        ratio = F.try_divide(count_col, total_col)
        return vote(ratio > bad_threshold, ratio <= good_threshold)

    mean_word_length = F.try_divide("word_chars", n_words)
    plain_ratio = F.try_divide("n_plain_words", n_words)
    short_ratio = F.try_divide("n_short_words", n_words)
    # In prose, vocabulary size grows at least as fast as the square root of the word count.
    lexical_richness = F.when(
        n_words >= MIN_WORDS, F.col("n_distinct_words") / F.sqrt(n_words)
    )
    return {
        "few_symbols": vote_on_ratio("n_symbols", 0.03, 0.1),
        "few_sign_runs": vote_on_ratio("n_sign_runs", 0.02, 0.1),
        "little_shouting": vote_on_ratio("n_shouted_words", 0.1, 0.3),
        "few_repeated_lines": vote_on_ratio("n_dup_lines", 0.1, 0.3, "n_lines"),
        "few_repeated_passages": vote_on_ratio("n_repeat_words", 0.05, 0.2),
        "few_doubled_words": vote_on_ratio("n_doubled_words", 0.05, 0.15),
        "plain_words": vote(plain_ratio < 0.7, plain_ratio >= 0.85),
        "function_words": vote(
            (short_ratio < 0.08) & (n_words >= MIN_WORDS), short_ratio >= 0.15
        ),
        "usual_word_length": vote(
            ~mean_word_length.between(3, 10), mean_word_length.between(4, 8)
        ),
        "rich_vocabulary": vote(lexical_richness < 2.5, lexical_richness >= 4),
    }


def fit_rules(statistics: DataFrame) -> LabelModel:
    """Estimate rule accuracies, in `rule_votes` order, from their votes on all `compute_text_statistics` rows."""
    votes = list(rule_votes().values())
    pattern_counts = sorted(statistics.groupBy(F.array(*votes)).count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(votes)
    )
    # Good text rarely fails a rule, while each type of low-quality text fails only some of them.
    initial_model = LabelModel.guess(
        len(votes), positive_share=0.8, on_positives=0.98, on_negatives=0.4
    )
    return fit_label_model(
        patterns, np.array([count for _, count in pattern_counts], float), initial_model
    )


def classify_quality(
    docs: DataFrame, min_probability: float = 0.5, model: LabelModel | None = None
) -> DataFrame:
    """Return `doc_id`, text statistics, `votes`, `quality_probability`, `base_failed` and `kept` for each document.

    `base_failed` flags hard failures that votes cannot override: fewer than MIN_WORDS words (including null or empty
    text), or over MAX_REPEATED_PERCENT of words in duplicate n-grams. Other documents are kept if their probability is
    at least `min_probability`. If no `model` is given, one is fitted to these documents, still reading each text only
    once. Duplicate rows are preserved and count towards the fit; other columns are ignored.
    """
    statistics = compute_text_statistics(docs)
    if model is None:
        statistics = materialize(statistics)
        model = fit_rules(statistics)
    votes = rule_votes()
    n_words = F.col("n_words")
    return (
        statistics.withColumn(
            "votes",
            F.struct(*(rule_vote.alias(name) for name, rule_vote in votes.items())),
        )
        .withColumn(
            "quality_probability",
            model.posterior([F.col("votes")[name] for name in votes]),
        )
        .withColumn(
            "base_failed",
            (n_words < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words),
        )
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
        )
    )
