"""A linear-chain conditional random field (Lafferty et al., 2001) that labels lines as boilerplate or content."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from forecourt.llm.training import minimise

BOILERPLATE, CONTENT = 0, 1
_CHAIN_LINES = 32
_STEPS = 120
_RATE = 0.3
_PULL_TO_PRIOR = 0.2


@dataclass(frozen=True)
class LineCrf:
    """CRF that scores a label sequence as `features @ weights` per content line plus `transitions[label, next_label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding on each sequence of lines delimited by `offsets`. Ties resolve to content."""
        scores = (features * self.weights).sum(axis=1).tolist()
        paths = (
            self._best_path(scores[start:end])
            for start, end in pairwise(offsets.tolist())
            if start < end
        )
        return np.array([label for path in paths for label in path], bool)

    def _best_path(self, scores: list[float]) -> list[bool]:
        (stay_boilerplate, enter_content), (exit_content, stay_content) = (
            self.transitions.tolist()
        )
        boilerplate = 0.0
        content = scores[0]
        backpointers = []
        for score in scores[1:]:
            to_boilerplate = (boilerplate + stay_boilerplate, content + exit_content)
            to_content = (boilerplate + enter_content, content + stay_content)
            backpointers.append(
                (
                    to_boilerplate[CONTENT] >= to_boilerplate[BOILERPLATE],
                    to_content[CONTENT] >= to_content[BOILERPLATE],
                )
            )
            boilerplate = max(to_boilerplate)
            content = max(to_content) + score
        path = [content >= boilerplate]
        for previous_labels in reversed(backpointers):
            path.append(previous_labels[path[-1]])
        return path[::-1]

    def refitted(self, features: np.ndarray, labels: np.ndarray) -> Self:
        """Fit a new model to a labeled line sequence by MAP estimation, with a Gaussian prior centered on this model."""
        chain_length = min(_CHAIN_LINES, len(labels))
        chain_indices = np.arange(
            -(-len(labels) // chain_length) * chain_length
        ).reshape(-1, chain_length).T % len(labels)
        features, labels = features[chain_indices], labels[chain_indices]
        observed_counts = np.bincount(
            (2 * labels[:-1] + labels[1:]).ravel(), minlength=4
        )
        prior = np.append(self.weights, self.transitions)

        def build_model(parameters: np.ndarray) -> Self:
            return type(self)(parameters[:-4], parameters[-4:].reshape(2, 2))

        def compute_gradient(parameters: np.ndarray, _: int) -> np.ndarray:
            content_probs, expected_counts = build_model(parameters).marginals(features)
            nll_gradient = np.append(
                np.einsum("lc,lcf->f", content_probs - labels, features),
                expected_counts.ravel() - observed_counts,
            )
            return nll_gradient + _PULL_TO_PRIOR * (parameters - prior)

        return build_model(minimise(compute_gradient, prior, _STEPS, _RATE))

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute content probabilities and expected transition counts with the forward-backward algorithm.

        `features` has shape (lines, chains, features).
        """
        scores = features @ self.weights
        emissions = np.exp(-np.logaddexp(0, np.stack([scores, -scores], axis=1)))
        transition_potentials = np.exp(self.transitions)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        scales = np.ones_like(scores)
        for line in range(1, len(scores)):
            forward[line] *= transition_potentials.T @ forward[line - 1]
            scales[line] = forward[line].sum(axis=0)
            forward[line] /= scales[line]
        expected_counts = np.zeros((2, 2))
        for line in reversed(range(1, len(scores))):
            backward_message = emissions[line] * backward[line] / scales[line]
            backward[line - 1] = transition_potentials @ backward_message
            expected_counts += transition_potentials * (
                forward[line - 1] @ backward_message.T
            )
        return (forward * backward)[:, CONTENT], expected_counts
