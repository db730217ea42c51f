"""Detect personal data (PII) using weak supervision and built-in Spark functions.

Regexes generate candidate spans. Labeling functions vote on each span based on its format, gazetteer lookups and
context. Expectation-maximisation estimates each labeler's accuracy from all candidates in the corpus, and the
resulting soft labels train a logistic regression span classifier that also uses kind and shape features.

Each text is processed within its row. Only the counts of the few distinct feature vectors are collected.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwatch.llm.columns import bind_once, scan_array
from martwatch.llm.fitting import fit_logistic
from martwatch.llm.personal_kinds import PERSONAL_DATA_KINDS, any_of
from martwatch.llm.weak_supervision import (
    LabelModel,
    fit_label_model,
    log_odds_to_probability,
    vote,
)

# Prior accuracy of each labeler, before fitting to the corpus.
LABELER_PRIOR_ACCURACIES = {
    "form": 0.8,
    "boundary": 0.9,
    "placeholder": 0.9,
    "gazetteer": 0.85,
    "before": 0.9,
    "after": 0.8,
}
# Span shape features: any, long, very long, contains a letter, contains a digit, contains a space.
SHAPE_PATTERNS = (".", ".{12}", ".{24}", r"\p{L}", "[0-9]", " ")
CONTEXT_CHARS = 48

_PLACEHOLDER = r"(?i)^\W*+(\w)(?:\W*+\1)++$|xxxx|^(?:John|Jane) Doe$"
_LINKING_WORDS = "address at is me no number on to us"


def _matches_kind_pattern(
    kind: Column, text: Column, field: str, build_pattern: Callable[[str], str] = str
) -> Column:
    """Match `text` against the pattern in `field` of the candidate's kind. Return null if that field is empty."""
    field_values = (
        (kind_id, getattr(spec, field))
        for kind_id, spec in enumerate(PERSONAL_DATA_KINDS)
    )
    return F.coalesce(
        *(
            F.when(kind == kind_id, text.rlike(build_pattern(words)))
            for kind_id, words in field_values
            if words
        )
    )


def _preceding_cue_pattern(words: str) -> str:
    return rf"(?iU)(?<!\p{{L}}){any_of(words)}\W{{1,4}}(?:{any_of(_LINKING_WORDS)}\W{{1,4}}){{0,3}}\z"


def _following_cue_pattern(words: str) -> str:
    return rf"^,? {any_of(words)}\b"


def _build_candidate(
    kind: Column, value: Column, before: Column, after: Column
) -> Column:
    """Build a span's feature struct: its kind, votes in LABELER_PRIOR_ACCURACIES order, and shape features."""
    is_valid = F.coalesce(
        *(
            F.when(kind == i, spec.is_valid(value))
            for i, spec in enumerate(PERSONAL_DATA_KINDS)
            if spec.is_valid
        )
    )
    always_false = F.lit(False)
    votes = F.array(
        bind_once(is_valid, lambda valid: vote(~valid, valid)),
        vote(
            before.rlike(r"[\p{L}\p{N}]\z") | after.rlike(r"^[\p{L}\p{N}]"),
            always_false,
        ),
        vote(value.rlike(_PLACEHOLDER), always_false),
        vote(
            _matches_kind_pattern(kind, value, "impersonal"),
            _matches_kind_pattern(kind, value, "known"),
        ),
        vote(
            _matches_kind_pattern(kind, before, "counter_cues", _preceding_cue_pattern),
            _matches_kind_pattern(kind, before, "cues", _preceding_cue_pattern),
        ),
        vote(
            _matches_kind_pattern(
                kind, after, "counter_sequels", _following_cue_pattern
            ),
            _matches_kind_pattern(kind, after, "sequels", _following_cue_pattern),
        ),
    )
    shapes = F.array(*map(value.rlike, SHAPE_PATTERNS)).cast("array<int>")
    return F.struct(kind.alias("kind"), votes.alias("votes"), shapes.alias("shapes"))


def _extract_kind_spans(scan: Column) -> Column:
    """Build the candidate spans of one kind, deriving offsets from the lengths of the matches and the gaps between."""
    values, gaps = scan["values"], scan["gaps"]

    def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
        return scan_array(
            F.transform(values, lambda value, i: length_fn(gaps[i]) + length_fn(value)),
            operator.add,
        )

    def build_span(end: Column, i: Column) -> Column:
        context = F.array(
            F.right(gaps[i], F.lit(CONTEXT_CHARS)),
            F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)),
        )
        return F.struct(
            (end[0] - F.length(values[i])).alias("start"),
            bind_once(
                context,
                lambda ctx: _build_candidate(scan["kind"], values[i], ctx[0], ctx[1]),
            ).alias("features"),
            end[0].alias("end"),
            (end[1] - F.octet_length(values[i])).alias("byte_start"),
            end[1].alias("byte_end"),
        )

    return F.transform(
        F.zip_with(
            compute_end_offsets(F.length),
            compute_end_offsets(F.octet_length),
            lambda char_end, byte_end: F.array(char_end, byte_end),
        ),
        build_span,
    )


def _find_candidate_spans(text: Column) -> Column:
    """Find all candidate spans in a text: the leftmost non-overlapping matches of each kind."""
    hints = sorted({kind.hint for kind in PERSONAL_DATA_KINDS})

    def scan_kind(kind_id: int, pattern: str) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = F.split(text, pattern).alias("gaps")
            return F.when(
                F.size(values) > 0,
                F.struct(F.lit(kind_id).alias("kind"), values.alias("values"), gaps),
            )

        return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)

    def scan_hinted_kinds(hint_matches: Column) -> Column:
        scans = (
            F.when(hint_matches[hints.index(kind.hint)], scan_kind(i, kind.pattern))
            for i, kind in enumerate(PERSONAL_DATA_KINDS)
        )
        return F.array(*scans)

    matches = F.filter(
        bind_once(F.array(*map(text.rlike, hints)), scan_hinted_kinds),
        lambda result: result.isNotNull(),
    )
    return F.flatten(F.transform(matches, _extract_kind_spans))


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic span classifier with estimated labeler accuracies, vote weights and per-kind shape weights."""

    labelers: LabelModel
    vote_weights: list[float]
    shape_weights: list[list[float]]

    def score(self, features: Column) -> Column:
        """Return the probability that a candidate is personal data."""
        weights = F.concat(
            F.lit(self.vote_weights), F.lit(self.shape_weights)[features["kind"]]
        )
        terms = F.zip_with(
            F.concat(features["votes"], features["shapes"]),
            weights,
            lambda value, weight: value * weight,
        )
        return log_odds_to_probability(
            F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        )


def _train_classifier(
    label_model: LabelModel, feature_table: np.ndarray
) -> SpanClassifier:
    """Fit the classifier to the label model's posteriors, given rows of votes, shapes, kind and count.

    With votes as features, it would only reproduce the label model. Each span is therefore also included with its votes
    masked and the classes balanced per kind, which forces the classifier to learn from the shape features.
    """
    votes = feature_table[:, : len(LABELER_PRIOR_ACCURACIES)]
    shapes = feature_table[:, len(LABELER_PRIOR_ACCURACIES) : -2]
    kinds = feature_table[:, -2]
    counts = feature_table[:, -1]
    shape_features = np.hstack(
        [shapes * (kinds == kind)[:, None] for kind in range(len(PERSONAL_DATA_KINDS))]
    )
    soft_labels = label_model.posteriors(votes)
    class_counts = counts * np.array([soft_labels, 1 - soft_labels])
    class_totals = np.array(
        [np.bincount(kinds, weights)[kinds] for weights in class_counts]
    )
    positive, negative = class_counts * class_totals.min(axis=0) / class_totals
    weights = fit_logistic(
        np.block([[votes, shape_features], [0 * votes, shape_features]]),
        np.concatenate([soft_labels, positive / (positive + negative)]),
        np.concatenate([counts, positive + negative]),
        prior=np.concatenate(
            [label_model.evidence()[1], np.zeros(shape_features.shape[1])]
        ),
    )
    vote_weights, shape_weights = np.split(weights, [len(LABELER_PRIOR_ACCURACIES)])
    return SpanClassifier(
        label_model,
        vote_weights.tolist(),
        shape_weights.reshape(len(PERSONAL_DATA_KINDS), -1).tolist(),
    )


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on all unlabeled candidates with at least one vote. With none, keep the prior accuracies."""
    candidates = docs.select(
        F.inline_outer(_find_candidate_spans(F.col("text"))["features"])
    )
    feature_counts = (
        candidates.groupBy("votes", "shapes", "kind").count().dropna().collect()
    )
    rows = sorted(
        (*votes, *shapes, kind, count)
        for votes, shapes, kind, count in feature_counts
        if any(votes)
    )
    feature_table = np.array(rows, np.int64).reshape(
        -1, len(LABELER_PRIOR_ACCURACIES) + len(SHAPE_PATTERNS) + 2
    )
    prior_accuracies = np.array(list(LABELER_PRIOR_ACCURACIES.values()))
    initial_model = LabelModel(0.5, prior_accuracies, prior_accuracies)
    return _train_classifier(
        fit_label_model(
            feature_table[:, : len(LABELER_PRIOR_ACCURACIES)],
            feature_table[:, -1],
            initial_model,
            balanced=True,
        ),
        feature_table,
    )


def _with_running_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return `func(spans, max_ends)`, where `max_ends[i]` is the maximum `byte_end` of the spans before index i."""
    return bind_once(
        spans,
        lambda bound_spans: bind_once(
            F.array_prepend(scan_array(bound_spans["byte_end"], F.greatest), 0),
            partial(func, bound_spans),
        ),
    )


def detect_personal_spans(
    text: Column, classifier: SpanClassifier, min_score: float = 0.5
) -> Column:
    """Return personal data spans sorted by start, then by PERSONAL_DATA_KINDS order. See `find_personal_data`."""
    kind_names = F.lit([kind.name for kind in PERSONAL_DATA_KINDS])
    base_flags = F.lit([kind.base for kind in PERSONAL_DATA_KINDS])

    def classify_span(span: Column) -> Column:
        features = span["features"]
        score = classifier.score(span["features"])
        is_base = base_flags[features["kind"]]
        is_positive = F.array_contains(features["votes"], 1) & (score >= min_score)
        fields = [
            kind_names[features["kind"]].alias("kind"),
            is_base.alias("base"),
            score.alias("score"),
        ]
        offsets = [
            span[name].alias(name)
            for name in ("start", "end", "byte_start", "byte_end")
        ]
        return F.when(
            F.when(is_base, features["votes"][0] == 1).otherwise(is_positive),
            F.struct(*fields, *offsets),
        )

    def drop_covered_spans(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: span["base"] | (span["byte_end"] > max_ends[i])
        )

    accepted = F.filter(
        F.transform(F.sort_array(_find_candidate_spans(text)), classify_span),
        lambda span: span.isNotNull(),
    )
    return _with_running_max_end(accepted, drop_covered_spans)


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier, min_score: float = 0.5
) -> DataFrame:
    """Add a `spans` column with the personal data detected in each row's full `text`.

    Each span has a `kind`, a `start` and exclusive `end` in code points, the same offsets in bytes, and the
    classifier's `score`. Valid email addresses, IP addresses, card numbers and phone numbers are `base` spans, which
    are always included and may overlap. Other candidates are included if they have a positive vote, score at least
    `min_score`, and aren't covered by earlier spans. Null or empty text has no spans. Rows are processed
    independently, including duplicates.
    """
    return docs.withColumn(
        "spans", detect_personal_spans(F.col("text"), classifier, min_score)
    )


def redact(
    docs: DataFrame, classifier: SpanClassifier, min_score: float = 0.5
) -> DataFrame:
    """Replace each span in `text` with a tag for its kind, such as `[EMAIL]`. Overlapping spans use the first's kind.

    All rows and other columns are preserved. Text without spans, including null, is unchanged.
    """

    def redact_text(spans: Column, max_ends: Column) -> Column:
        def replace_spans(text_bytes: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                gap = F.substring(
                    text_bytes, max_ends[i] + 1, span["byte_start"] - max_ends[i]
                ).cast("string")
                tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
                return F.when(span["byte_start"] >= max_ends[i], F.concat(gap, tag))

            suffix = F.substring(
                text_bytes, F.element_at(max_ends, -1) + 1, F.length(text_bytes)
            ).cast("string")
            return F.concat_ws("", F.transform(spans, build_segment), suffix)

        return F.when(F.size(spans) == 0, F.col("text")).otherwise(
            bind_once(F.col("text").cast("binary"), replace_spans)
        )

    return docs.withColumn(
        "text",
        _with_running_max_end(
            detect_personal_spans(F.col("text"), classifier, min_score), redact_text
        ),
    )
