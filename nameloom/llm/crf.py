"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Each position has binary features, which score the true label against the false label, and a transition type,
which selects the matrix of transition scores that links it to the previous position.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from nameloom.functions.python import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class LabelledSequence:
    """A training sequence with the features, transition type (``joints``) and label of each position."""

    features: Sequence[Sequence[str]]
    joints: Sequence[int]
    labels: Sequence[bool]


@dataclass(frozen=True)
class CrfModel:
    """A fitted CRF with feature ``weights`` and scores in ``transitions[transition type][previous label][label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], transition_types: Sequence[int]
    ) -> list[bool]:
        """Return the most probable labels using Viterbi. Unknown features score 0 and ties resolve to false."""
        scores = [
            sum(self.weights.get(name, 0.0) for name in sorted(names))
            for names in features
        ]
        if not scores:
            return []
        best_scores, backpointers = (0.0, scores[0]), []
        for score, transition_type in zip(scores[1:], transition_types[1:]):
            from_false, from_true = self.transitions[transition_type]
            path_scores = [
                (best_scores[0] + from_false[label], best_scores[1] + from_true[label])
                for label in (0, 1)
            ]
            backpointers.append(
                [via_true > via_false for via_false, via_true in path_scores]
            )
            best_scores = max(path_scores[0]), max(path_scores[1]) + score
        labels = [best_scores[1] > best_scores[0]]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_crf(
    sequences: Sequence[LabelledSequence],
    num_transition_types: int,
    penalty: float = 1.0,
    max_iter: int = 80,
) -> CrfModel:
    """Maximise the conditional likelihood of non-empty ``sequences`` using L-BFGS, with an L2 ``penalty``."""
    objective = NegativeLogLikelihood(sequences, num_transition_types, penalty)
    weights, transitions = objective.split(
        _minimise_lbfgs(objective.loss, np.zeros(objective.size), max_iter)
    )
    return CrfModel(dict(zip(objective.names, weights.tolist())), transitions.tolist())


class NegativeLogLikelihood:
    """The L2-regularised negative log-likelihood, vectorised across all sequences at each time step."""

    def __init__(
        self,
        sequences: Sequence[LabelledSequence],
        num_transition_types: int,
        penalty: float,
    ):
        sequences = sorted(sequences, key=lambda seq: -len(seq.labels))
        self.names = sorted(
            {name for seq in sequences for names in seq.features for name in names}
        )
        self.size = len(self.names) + 4 * num_transition_types
        self._penalty = penalty
        # Pack positions in time-major order, longest sequence first, so each step is a contiguous slice of every array.
        batch_sizes = Counter(
            step for seq in sequences for step in range(len(seq.labels))
        )
        positions = [
            (seq, step)
            for step in range(len(batch_sizes))
            for seq in sequences[: batch_sizes[step]]
        ]
        offsets = np.cumsum(
            [0, *(batch_sizes[step] for step in range(len(batch_sizes)))]
        )
        self._steps = [
            (
                slice(offsets[step - 1], offsets[step - 1] + batch_sizes[step]),
                slice(offsets[step], offsets[step + 1]),
            )
            for step in range(1, len(batch_sizes))
        ]
        self._first = slice(0, len(sequences))
        feature_ids = {name: index for index, name in enumerate(self.names)}
        self._features = np.array(
            [
                feature_ids[name]
                for seq, step in positions
                for name in seq.features[step]
            ],
            np.intp,
        )
        self._owners = np.repeat(
            np.arange(len(positions)),
            [len(seq.features[step]) for seq, step in positions],
        )
        self._joints = np.array([seq.joints[step] for seq, step in positions], np.intp)
        labels = np.array([seq.labels[step] for seq, step in positions], np.intp)
        self._observed = np.zeros(self.size)
        feature_counts, transition_counts = self.split(self._observed)
        np.add.at(feature_counts, self._features, labels[self._owners])
        for prev, curr in self._steps:
            np.add.at(
                transition_counts, (self._joints[curr], labels[prev], labels[curr]), 1
            )

    def split(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split the parameter vector into views of the feature weights and the transition scores."""
        return parameters[: len(self.names)], parameters[len(self.names) :].reshape(
            -1, 2, 2
        )

    def loss(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the loss and its gradient using the scaled forward-backward algorithm."""
        weights, transitions = self.split(parameters)
        scores = np.bincount(self._owners, weights[self._features], len(self._joints))
        log_norms = np.logaddexp(0, scores)
        emissions = np.exp(np.column_stack([-log_norms, scores - log_norms]))
        transition_potentials = np.exp(transitions)[self._joints]

        forward = emissions.copy()
        scales = np.ones(len(scores))
        for prev, curr in self._steps:
            forward[curr] *= np.einsum(
                "ni,nij->nj", forward[prev], transition_potentials[curr]
            )
            scales[curr] = forward[curr].sum(axis=1)
            forward[curr] /= scales[curr, None]
        backward = np.ones_like(forward)
        expected = np.zeros(self.size)
        expected_features, expected_transitions = self.split(expected)
        for prev, curr in reversed(self._steps):
            backward_terms = (
                transition_potentials[curr]
                * (emissions[curr] * backward[curr] / scales[curr, None])[:, None, :]
            )
            backward[prev] = backward_terms.sum(axis=2)
            np.add.at(
                expected_transitions,
                self._joints[curr],
                forward[prev][:, :, None] * backward_terms,
            )
        true_marginals = forward[:, 1] * backward[:, 1]
        expected_features += np.bincount(
            self._features, true_marginals[self._owners], len(weights)
        )

        value = (
            log_norms.sum()
            + np.log(scales).sum()
            - parameters @ (self._observed - self._penalty / 2 * parameters)
        )
        return value, expected - self._observed + self._penalty * parameters


def _minimise_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    parameters: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strongly convex ``loss`` using L-BFGS with a backtracking line search."""
    (value, gradient), history = loss(parameters), []
    for _ in range(max_iter):
        if np.linalg.norm(gradient) < 1e-4:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        # Cap the largest parameter update to prevent overflow in the exponentials.
        direction /= max(np.abs(direction).max() / 5, 1)
        while (
            not (trial := loss(parameters + direction))[0]
            <= value + 1e-4 * gradient @ direction
        ):
            direction /= 2
        if trial[0] >= value:
            break
        history = [*history[-9:], (direction, trial[1] - gradient)]
        parameters, (value, gradient) = parameters + direction, trial
    return parameters
