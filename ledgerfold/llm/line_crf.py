"""A two-state linear-chain conditional random field (CRF) for labelling sequences of lines (Lafferty et al., 2001)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ledgerfold.llm import ragged

TRAINING_STEPS = 150
LEARNING_RATE = 0.15
# Precision of the Gaussian prior on all weights (L2 regularisation strength).
PRIOR_PRECISION = 1.0


@dataclass(frozen=True)
class LineModel:
    """CRF with emission score ``features @ weights + bias`` for the true state, plus ``transitions[prev, next]``."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely state path for each sequence using Viterbi decoding. Ties resolve to true.

        With two states, it is enough to track the score margin between the best paths ending in true and in false.
        """
        (false_false, false_true), (true_false, true_true) = self.transitions.tolist()
        margins = (features @ self.weights + self.bias).tolist()
        states = [False] * len(margins)
        for start, end in pairwise(np.unique(offsets).tolist()):
            for line in range(start + 1, end):
                prev_margin = margins[line - 1]
                margins[line] += max(false_true, prev_margin + true_true) - max(
                    false_false, prev_margin + true_false
                )
            transition_margin = 0.0
            for line in reversed(range(start, end)):
                states[line] = margins[line] + transition_margin >= 0
                transition_margin = (
                    true_true - false_true if states[line] else true_false - false_false
                )
        return np.array(states, bool)


def fit_line_model(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> LineModel:
    """Fit the CRF by maximising conditional likelihood with Adam. With no training data, every line decodes as true.

    Training is vectorised across sequences but loops over line positions, so sequences should be short.
    """
    n_features = features.shape[1]
    if not len(labels):
        return LineModel(np.zeros(n_features), 0.0, np.zeros((2, 2)))
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    inputs = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    positions = ragged.local_indices(offsets)
    lines_by_position = [
        np.flatnonzero(positions == position)
        for position in range(1, positions.max() + 1)
    ]
    observed = np.bincount(
        (2 * np.roll(labels, 1) + labels)[positions > 0], minlength=4
    )

    parameters, first_moment, second_moment = np.zeros((3, n_features + 5))
    for step in range(1, TRAINING_STEPS + 1):
        marginals, expected = compute_marginals(
            inputs @ parameters[:-4], parameters[-4:].reshape(2, 2), lines_by_position
        )
        gradient = (
            np.append((labels - marginals) @ inputs, observed - expected.ravel())
            - PRIOR_PRECISION * parameters
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        parameters += (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
    weights = parameters[:n_features] / std
    return LineModel(
        weights,
        float(parameters[n_features] - mean @ weights),
        parameters[-4:].reshape(2, 2),
    )


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, lines_by_position: list[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Compute each line's probability of being true and the expected transition counts using forward-backward.

    ``lines_by_position`` holds the indices of the second lines of all sequences, then the third lines, and so on.
    """
    centred_probs = np.tanh(scores / 2) / 2
    emissions = np.column_stack([0.5 - centred_probs, 0.5 + centred_probs])
    transition_potentials = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for lines in lines_by_position:
        forward[lines] = _normalise_rows(
            forward[lines - 1] @ transition_potentials * emissions[lines]
        )
    expected = np.zeros((2, 2))
    for lines in reversed(lines_by_position):
        alpha = forward[lines - 1]
        weighted_beta = emissions[lines] * backward[lines]
        message = weighted_beta @ transition_potentials.T
        backward[lines - 1] = _normalise_rows(message)
        expected += transition_potentials * (
            (alpha / (alpha * message).sum(axis=1, keepdims=True)).T @ weighted_beta
        )
    return _normalise_rows(forward * backward)[:, 1], expected


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
