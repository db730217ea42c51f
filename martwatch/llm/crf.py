"""Linear-chain conditional random field (CRF) with binary labels, vectorized across sequences.

Sequences are concatenated into one array, and `lengths` holds their lengths, which must be nonzero. An item's emission
is the score of label 1 relative to label 0, and `transitions[a, b]` is the score of label b following label a.
"""

import numpy as np

from martwatch.llm.batches import sizes_to_offsets
from martwatch.llm.fitting import minimize, sigmoid


def _forward_messages(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each item's forward message as log-odds, and the log partition function summed over all sequences."""
    offsets = sizes_to_offsets(lengths)
    messages = np.zeros(len(emissions))
    log_partition = 0.0
    positions = offsets[:-1]
    last_positions = offsets[1:] - 1
    while (active := positions < last_positions).any():
        positions = positions[active]
        last_positions = last_positions[active]
        belief = messages[positions] + emissions[positions]
        to_zero, to_one = (
            np.logaddexp(transitions[0, label], belief + transitions[1, label])
            for label in (0, 1)
        )
        positions = positions + 1
        messages[positions] = to_one - to_zero
        log_partition += to_zero.sum()
    return (
        messages,
        log_partition + np.logaddexp(0, (messages + emissions)[offsets[1:] - 1]).sum(),
    )


def _forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    forward, log_partition = _forward_messages(emissions, lengths, transitions)
    backward, _ = _forward_messages(emissions[::-1], lengths[::-1], transitions.T)
    return forward, backward[::-1], log_partition


def compute_marginals(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of label 1 for each item, given its full sequence."""
    forward, backward, _ = _forward_backward(emissions, lengths, transitions)
    return sigmoid(forward + emissions + backward)


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    emission_penalty: float,
    transition_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit emission weights and transition scores by maximizing the L2-regularized conditional log-likelihood."""
    pair_starts = np.setdiff1d(np.arange(len(labels)), sizes_to_offsets(lengths) - 1)
    transition_counts = np.bincount(
        2 * labels[pair_starts] + labels[pair_starts + 1], minlength=4
    )
    observed = np.concatenate([features.T @ labels, transition_counts])
    penalties = np.concatenate(
        [np.full(features.shape[1], emission_penalty), np.full(4, transition_penalty)]
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = features @ params[:-4]
        forward, backward, log_partition = _forward_backward(
            emissions, lengths, params[-4:].reshape(2, 2)
        )
        left = (forward + emissions)[pair_starts]
        right = (backward + emissions)[pair_starts + 1]
        pair_scores = (
            np.array([np.zeros_like(left), right, left, left + right])
            + params[-4:, None]
        )
        factors = np.exp(pair_scores - pair_scores.max(axis=0))
        expected = [
            features.T @ sigmoid(forward + emissions + backward),
            (factors / factors.sum(axis=0)).sum(axis=1),
        ]
        loss = log_partition - observed @ params + penalties @ params**2 / 2
        return loss, np.concatenate(expected) - observed + penalties * params

    fitted_params = minimize(objective, np.zeros(len(observed)))
    return fitted_params[:-4], fitted_params[-4:].reshape(2, 2)
