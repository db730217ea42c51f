"""Weak supervision: estimate labeler accuracies from their agreement, without ground truth.

A labeler votes 1 (positive), -1 (negative) or 0 (abstain). Labelers are assumed conditionally independent given the
true class, so expectation-maximisation needs only the count of each vote pattern. Spark aggregates these counts over
all rows, and k labelers produce at most 3^k patterns regardless of the row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from martwatch.llm.fitting import sigmoid

# Weight of the prior in rows, so that a small corpus can't override it.
PRIOR_PSEUDOCOUNT = 50
MAX_ACCURACY = 0.995
MAX_ITERATIONS = 500


def vote(is_negative: Column, is_positive: Column) -> Column:
    """Return a labeler's vote: -1, 1, or 0 (abstain) if neither condition holds. Negative takes precedence."""
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def log_odds_to_probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior and each labeler's accuracy on positive and negative rows."""

    positive_share: float
    on_positives: np.ndarray
    on_negatives: np.ndarray

    @classmethod
    def guess(
        cls,
        n_labelers: int,
        positive_share: float,
        on_positives: float,
        on_negatives: float,
    ) -> "LabelModel":
        """Create an initial model with the same accuracies for every labeler."""
        return cls(
            positive_share,
            np.full(n_labelers, on_positives),
            np.full(n_labelers, on_negatives),
        )

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds and the positive and negative vote weights, clipped so no vote changes sign."""
        return (
            float(np.log(self.positive_share / (1 - self.positive_share))),
            np.log(self.on_positives / (1 - self.on_negatives)).clip(min=0),
            np.log((1 - self.on_positives) / self.on_negatives).clip(max=0),
        )

    def posteriors(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each vote pattern."""
        prior_log_odds, pos_weights, neg_weights = self.evidence()
        return sigmoid(
            prior_log_odds + (patterns > 0) @ pos_weights + (patterns < 0) @ neg_weights
        )

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability of the positive class as a Spark column."""
        prior_log_odds, pos_weights, neg_weights = self.evidence()
        terms = (
            F.when(vote_col > 0, float(pos_weight))
            .when(vote_col < 0, float(neg_weight))
            .otherwise(0.0)
            for vote_col, pos_weight, neg_weight in zip(
                votes, pos_weights, neg_weights, strict=True
            )
        )
        return log_odds_to_probability(sum(terms, F.lit(prior_log_odds)))


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, prior: LabelModel, balanced: bool = False
) -> LabelModel:
    """Fit a label model to vote `patterns` and their `counts` by expectation-maximisation, starting from `prior`.

    With `balanced`, each labeler has one accuracy for both classes and the class prior stays fixed. Use this for
    labelers that mostly vote one way, since their votes say nothing about their error rate on the other class.
    """
    pos_votes, neg_votes = patterns > 0, patterns < 0

    def estimate_rate(
        count: np.ndarray, total: np.ndarray, prior_rate: np.ndarray | float
    ) -> np.ndarray:
        return np.clip(
            (count + PRIOR_PSEUDOCOUNT * prior_rate) / (total + PRIOR_PSEUDOCOUNT),
            1 - MAX_ACCURACY,
            MAX_ACCURACY,
        )

    model = prior
    posteriors = prior.posteriors(patterns)
    for _ in range(MAX_ITERATIONS):
        positives = counts * posteriors
        negatives = counts * (1 - posteriors)
        n_correct = np.array([positives @ pos_votes, negatives @ neg_votes])
        n_votes = n_correct + np.array([positives @ neg_votes, negatives @ pos_votes])
        if balanced:
            n_correct = n_correct + n_correct[::-1]
            n_votes = n_votes + n_votes[::-1]
        model = LabelModel(
            (
                prior.positive_share
                if balanced
                else float(
                    estimate_rate(positives.sum(), counts.sum(), prior.positive_share)
                )
            ),
            estimate_rate(n_correct[0], n_votes[0], prior.on_positives),
            estimate_rate(n_correct[1], n_votes[1], prior.on_negatives),
        )
        previous = posteriors
        posteriors = model.posteriors(patterns)
        if np.allclose(previous, posteriors, rtol=0, atol=1e-9):
            break
    return model
