"""Learn a toxicity model's lexicon, false-positive allowlist and weights from labelled documents."""

import heapq
from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from martwatch.llm.batches import with_computed_columns
from martwatch.llm.fitting import fit_logistic
from martwatch.llm.inputs import sample_labelled_docs
from martwatch.llm.lexicon import STEM_WILDCARD, WORD, normalize
from martwatch.llm.toxicity import (
    DEFAULT_WEIGHTS,
    SEED_TERMS,
    SLICE_BYTES,
    ToxicityModel,
)
from martwatch.operators.execution import materialize

STEM_LENGTHS = range(3, 9)
MAX_TERM_LENGTH = 40
# Minimum ratio of a candidate's frequency in toxic documents to its frequency in clean documents.
MIN_LIFT = 8
# Minimum log-likelihood gain for a term. Some word in any vocabulary will come close to this by chance.
MIN_GAIN = 5.0
# Minimum lift to keep a stem, measured over its matching words that are not terms themselves.
MIN_STEM_LIFT = 2
# Batch size for collecting candidates to the driver. It does not affect the resulting lexicon.
CANDIDATES_PER_FETCH = 5_000


def _distinct_words(texts: pa.Array) -> list[pa.Array]:
    word_sets = [set(WORD.findall(text)) for text in texts.to_pylist()]
    normalized = {word: normalize(word) for word in set().union(*word_sets)}
    return [
        pa.array(
            [set(map(normalized.get, words)) for words in word_sets],
            pa.list_(pa.string()),
        )
    ]


def _explode_terms(words: DataFrame) -> DataFrame:
    """Explode each word into one `term` row for the word itself and one for each of its stems."""
    word = F.col("word")
    wildcard = F.lit(STEM_WILDCARD)
    stems = (
        F.when(F.length(word) >= size, F.concat(F.substring(word, 1, size), wildcard))
        for size in STEM_LENGTHS
    )
    return words.withColumn("term", F.explode(F.array("word", *stems))).dropna(
        subset="term"
    )


def _term_and_stems(term: str) -> set[str]:
    """Return a term and its stems."""
    return {term, *(term[:size] + STEM_WILDCARD for size in STEM_LENGTHS)}


def _smoothed_precision(n_toxic: Column, n_clean: Column, toxic_rate: float) -> Column:
    """Return the fraction of occurrences that are toxic, smoothed towards the base rate with a pseudocount of one."""
    return (n_toxic + toxic_rate) / (n_toxic + n_clean + 1)


def _residual_weight(doc_ids: Iterable[int], residuals: Mapping[int, float]) -> float:
    return sum(residuals.get(doc_id, 1.0) for doc_id in doc_ids)


def _get_top_candidates(
    candidates: DataFrame, selected: Collection[str], residuals: Mapping[int, float]
) -> list[Row]:
    """Return the top candidates by current gain, excluding those below MIN_GAIN or covered by a selected term."""

    def sum_residuals(toxic_doc_ids: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [
                    _residual_weight(doc_ids.as_py(), residuals)
                    for doc_ids in toxic_doc_ids
                ],
                pa.float64(),
            )
        ]

    term = F.col("term")
    gain = F.col("unexplained") * F.col("strength")
    stems = F.lit(
        [stem[:-1] for stem in selected if stem.endswith(STEM_WILDCARD)]
    ).cast("array<string>")
    uncovered = candidates.filter(
        ~term.isin(*selected) & ~F.exists(stems, lambda stem: term.startswith(stem))
    )
    eligible = with_computed_columns(
        uncovered, "toxic", sum_residuals, "unexplained double"
    ).filter(gain >= MIN_GAIN)
    return eligible.orderBy(
        -gain, term.endswith(STEM_WILDCARD), -F.length(term), term
    ).take(CANDIDATES_PER_FETCH)


def _choose_terms(candidates: DataFrame, seeds: Collection[str]) -> list[str]:
    """Greedily select terms by gain, favouring toxic documents that the selected terms cover least.

    Every word of a toxic document with many near-duplicates is frequent among toxic documents, so frequency alone
    would fill the lexicon with harmless words. Instead, a document's weight is halved for each selected term in it.

    Gains never increase, so the best fetched term is the global best as long as it ranks no lower than the batch's
    last term did at fetch time. Once no term meets that cutoff, all candidates are re-ranked.
    """
    residuals, selected = {}, list(seeds)

    def downweight_docs(row: Row) -> None:
        residuals.update(
            {doc_id: residuals.get(doc_id, 1.0) / 2 for doc_id in row.toxic}
        )

    def rank_key(row: Row) -> tuple[float, bool, int, str]:
        return (
            -_residual_weight(row.toxic, residuals) * row.strength,
            row.term.endswith(STEM_WILDCARD),
            -len(row.term),
            row.term,
        )

    for seed in candidates.filter(F.col("term").isin(*seeds)).collect():
        downweight_docs(seed)
    while batch := {
        row.term: row for row in _get_top_candidates(candidates, selected, residuals)
    }:
        heap = sorted(map(rank_key, batch.values()))
        is_last_batch = len(batch) < CANDIDATES_PER_FETCH
        cutoff = heap[-1]
        while heap and -heap[0][0] >= MIN_GAIN and (is_last_batch or heap[0] <= cutoff):
            *_, term = cached_key = heapq.heappop(heap)
            if (current_key := rank_key(batch[term])) != cached_key:
                heapq.heappush(heap, current_key)
            elif not any(
                stem.endswith(STEM_WILDCARD) and term.startswith(stem[:-1])
                for stem in selected
            ):
                selected.append(term)
                downweight_docs(batch[term])
        if is_last_batch:
            break
    return selected


def _weight_term_families(
    candidates: DataFrame, selected: Collection[str], toxic_rate: float
) -> dict[str, float]:
    """Compute weights for the selected words, the stems of all selected terms, and the candidates matching those stems.

    A stem's weight uses only the words that are not terms themselves, since it will match only those. Otherwise a
    prefix would inherit the weight of a single insult and apply it to every word with that prefix.
    """
    term = F.col("term")
    n_toxic = F.col("uses")
    n_clean = F.col("clean")
    is_root = term.isin(*set().union(*map(_term_and_stems, selected)))
    members = _explode_terms(
        candidates.filter(~term.endswith(STEM_WILDCARD)).withColumnRenamed(
            "term", "word"
        )
    ).filter(is_root)
    roots = (
        candidates.filter(is_root)
        .select(term, n_toxic, n_clean)
        .union(members.select(term, -n_toxic, -n_clean))
        .groupBy(term)
        .agg(F.sum(n_toxic).alias("uses"), F.sum(n_clean).alias("clean"))
        .filter(
            (n_toxic > 1)
            & (n_toxic * (1 - toxic_rate) >= MIN_STEM_LIFT * n_clean * toxic_rate)
        )
    )
    lexicon = roots.union(members.select("word", n_toxic, n_clean).distinct())
    return dict(
        sorted(
            lexicon.select(
                term, _smoothed_precision(n_toxic, n_clean, toxic_rate)
            ).collect()
        )
    )


def _mine_terms(
    sample: DataFrame,
    doc_words: DataFrame,
    clean_words: DataFrame,
    seeds: Collection[str],
) -> dict[str, float]:
    n_toxic, n_clean = sample.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not n_toxic or not n_clean:
        return dict.fromkeys(seeds, 1.0)
    toxic_rate = n_toxic / (n_toxic + n_clean)
    toxic_by_term = _explode_terms(doc_words.filter("label = 1")).groupBy("term")
    clean_counts = (
        _explode_terms(clean_words).groupBy("term").agg(F.sum("count").alias("clean"))
    )
    candidates = materialize(
        toxic_by_term.agg(
            F.collect_set("doc_id").alias("toxic"), F.count("*").alias("uses")
        )
        .filter(F.size("toxic") > 1)
        .join(clean_counts, "term", "left")
        .select(
            "term",
            "uses",
            F.sort_array("toxic").alias("toxic"),
            F.coalesce("clean", F.lit(0)).alias("clean"),
        )
        .filter(
            F.size("toxic") * float(n_clean)
            > F.col("clean") * float(MIN_LIFT * n_toxic)
        )
        .withColumn(
            "strength",
            F.log(
                _smoothed_precision(F.size("toxic"), F.col("clean"), toxic_rate)
                / toxic_rate
            ),
        )
    )
    return _weight_term_families(
        candidates, _choose_terms(candidates, seeds), toxic_rate
    ) | dict.fromkeys(seeds, 1.0)


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Deduplicate documents by `label` and `words`, keeping the lowest `doc_id`."""
    words_hash = F.sha2(F.array_join(F.sort_array("words"), " "), 256)
    first_ids = materialize(
        sample.groupBy("label", words_hash)
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    return sample.join(F.broadcast(first_ids), "doc_id", "left_semi")


def _find_false_matches(clean_words: DataFrame, model: ToxicityModel) -> frozenset[str]:
    """Return the words from clean documents that the model would wrongly match as misspelled terms."""

    def flag_fuzzy_matches(words: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [
                    bool(match and match.edits)
                    for match in map(model.match, words.to_pylist())
                ]
            )
        ]

    false_matches = with_computed_columns(
        clean_words, "word", flag_fuzzy_matches, "resembles boolean"
    ).filter("resembles")
    return frozenset(row.word for row in false_matches.select("word").collect())


def _fit_weights(sample: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(model.examine(texts)[1].tolist())]

    featurized = with_computed_columns(
        sample.select("label", "text"),
        "text",
        extract_features,
        "features array<double>",
        SLICE_BYTES,
    )
    rows = sorted(
        (*row.features, row.label) for row in featurized.drop("text").collect()
    )
    matrix = np.array(rows).reshape(-1, len(DEFAULT_WEIGHTS) + 1)
    return tuple(
        fit_logistic(
            matrix[:, :-1],
            matrix[:, -1],
            np.ones(len(matrix)),
            np.array(DEFAULT_WEIGHTS),
        ).tolist()
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Collection[str] = SEED_TERMS,
    max_docs: int = 10_000,
) -> ToxicityModel:
    """Fit a model to a sample of at most `max_docs` documents whose `label` in `labels` is 1 (toxic) or 0.

    The lexicon contains the `seeds` plus the words and stems that best predict the labels in the deduplicated
    sample. Without labels, the model uses only the seeds and the default weights.
    """
    sample = sample_labelled_docs(docs, labels, max_docs)
    sample = materialize(
        with_computed_columns(sample, "text", _distinct_words, "words array<string>")
    )
    deduped = _deduplicate_sample(sample)
    doc_words = deduped.select(
        "doc_id", "label", F.explode("words").alias("word")
    ).filter(F.length("word") <= MAX_TERM_LENGTH)
    clean_words = materialize(doc_words.filter("label = 0").groupBy("word").count())
    model = ToxicityModel(_mine_terms(deduped, doc_words, clean_words, seeds))
    model = replace(model, harmless=_find_false_matches(clean_words, model))
    return replace(model, weights=_fit_weights(sample, model))
