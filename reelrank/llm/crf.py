"""Forward-backward inference and training for a linear-chain conditional random field.

See Sutton and McCallum, "An Introduction to Conditional Random Fields" (2012). Sequences are passed
concatenated, along with their lengths. The concatenated input is split into fixed-length chunks
(lanes) that are processed in lockstep, so one million-word sequence costs no more than many short
ones.
"""

from typing import NamedTuple

import numpy as np

from reelrank.functions.matrices import concat_ranges
from reelrank.llm.texts import lengths_to_offsets

_LANE = 256
_ITERATIONS = 40
_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0


class SparseFeatures(NamedTuple):
    """Sparse binary word-feature matrix in COO format, with ``n_words`` distinct words as rows."""

    words: np.ndarray
    features: np.ndarray
    n_words: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's score for each label, given one row of weights per label."""
        label_scores = [
            np.bincount(self.words, row[self.features], self.n_words) for row in weights
        ]
        return np.column_stack(label_scores).astype(float)


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each label at each position, given its full sequence."""
    forward, potentials, backward = _forward_backward(scores, transitions, lengths)
    return _normalize_rows(forward * potentials * backward)


def train(
    features: SparseFeatures,
    words: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    n_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transition scores by AdaGrad on the L2-regularized log likelihood."""
    n_labels = labels.max() + 1
    one_hot = np.eye(n_labels)[labels]
    next_positions = concat_ranges(lengths_to_offsets(lengths)[:-1] + 1, lengths - 1)
    weights = np.zeros((n_labels, n_features))
    transitions = np.zeros((n_labels, n_labels))
    squared_grad_sums = [np.ones_like(weights), np.ones_like(transitions)]
    for _ in range(_ITERATIONS):
        scores = features.scores(weights)[words]
        forward, potentials, backward = _forward_backward(scores, transitions, lengths)
        errors = one_hot - _normalize_rows(forward * potentials * backward)
        word_errors = [np.bincount(words, error)[features.words] for error in errors.T]
        weight_grad = [
            np.bincount(features.features, error, n_features) for error in word_errors
        ]

        prev_messages = (forward * potentials)[next_positions - 1]
        transition_potentials = np.exp(transitions)
        next_messages = (potentials * backward)[next_positions]
        normalizers = ((prev_messages @ transition_potentials) * next_messages).sum(
            axis=1, keepdims=True
        )
        expected_counts = (
            (prev_messages / normalizers).T @ next_messages * transition_potentials
        )
        transition_grad = (
            one_hot[next_positions - 1].T @ one_hot[next_positions] - expected_counts
        )
        for params, likelihood_grad, squared_grad_sum in zip(
            [weights, transitions], [weight_grad, transition_grad], squared_grad_sums
        ):
            gradient = likelihood_grad - _L2_PENALTY * params
            squared_grad_sum += gradient**2
            params += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights, transitions


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the forward message, unary potentials and backward message for each position."""
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    transition_potentials = np.exp(transitions)
    is_boundary = np.zeros(len(scores) + 1, bool)
    is_boundary[lengths_to_offsets(lengths)] = True
    forward = _propagate_messages(potentials, transition_potentials, is_boundary[:-1])
    backward = _propagate_messages(
        potentials[::-1], transition_potentials.T, is_boundary[:0:-1]
    )[::-1]
    return forward, potentials, backward


def _propagate_messages(
    potentials: np.ndarray,
    transition_potentials: np.ndarray,
    is_sequence_start: np.ndarray,
) -> np.ndarray:
    """Compute the message into each position from earlier positions in its sequence, up to scale.

    Each lane is initialized with the preceding lane's final message from the previous pass. Passes
    repeat until those messages converge, at which point the result equals the sequential one. The
    effect of the initial message decays within a lane, so two passes are almost always enough.
    """
    n_lanes = -(-len(potentials) // _LANE)
    n_labels = len(transition_potentials)
    positions = np.arange(_LANE)[:, None] + _LANE * np.arange(n_lanes)
    lane_potentials = potentials.take(positions, axis=0, mode="clip")
    reset_mask = is_sequence_start.take(positions, mode="clip")
    messages = np.empty_like(lane_potentials)
    initial_messages = np.ones((n_lanes, n_labels))
    while True:
        message = initial_messages
        for step in range(_LANE):
            messages[step] = message
            messages[step, reset_mask[step]] = 1
            message = _normalize_rows(
                (messages[step] * lane_potentials[step]) @ transition_potentials
            )
        prev_initial_messages = initial_messages
        initial_messages = np.roll(message, 1, axis=0)
        if np.allclose(initial_messages, prev_initial_messages, rtol=1e-12, atol=0):
            return messages.swapaxes(0, 1).reshape(-1, n_labels)[: len(potentials)]


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.einsum("ij->i", rows)[:, None]
