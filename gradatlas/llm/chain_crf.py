"""A linear-chain conditional random field (CRF) with binary labels: good and bad.

Lines from many documents are concatenated into one chain, with zero coupling at document
boundaries. Forward and backward messages are prefix products of 2x2 matrices, computed by a
parallel scan, so runtime is linear regardless of how lines are distributed across documents.
"""

from dataclasses import dataclass

import numpy as np

from gradatlas.llm.fitting import minimise
from gradatlas.llm.texts import run_start_mask

_MAX_LOG_POTENTIAL = 40.0
_LABEL_NOISE = 1e-3
_FINITE_DIFFERENCE_STEP = 1e-5


@dataclass(frozen=True)
class ChainBatch:
    """Per-line ``features``, ``lengths`` and document indices (``owners``) for ``size`` documents."""

    features: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    size: int

    def continues(self) -> np.ndarray:
        """Return a mask of the lines that belong to the same document as the previous line."""
        return ~run_start_mask(self.owners)

    def windows(self) -> np.ndarray:
        """Concatenate each line's features and bias term with those of the adjacent lines."""
        line_features = np.column_stack([self.features, np.ones(len(self.features))])
        has_previous = self.continues()[:, None]
        previous_features = np.roll(line_features, 1, axis=0) * has_previous
        next_features = np.roll(line_features * has_previous, -1, axis=0)
        return np.hstack([line_features, previous_features, next_features])

    def shares(self) -> np.ndarray:
        """Return each line's length as a fraction of its document's length."""
        return self.lengths / self.totals(self.lengths)[self.owners]

    def totals(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, self.size).astype(float)


@dataclass(frozen=True)
class ChainCrf:
    """CRF with unary ``weights`` for the good label and a ``coupling`` for equal adjacent labels."""

    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(
        cls, batch: ChainBatch, labels: np.ndarray, l2_penalty: float
    ) -> "ChainCrf":
        """Fit the model to document-level labels, treating line labels as latent variables.

        The loss is the cross-entropy of the document scores. Its gradient requires only the
        marginals under slightly perturbed potentials (Domke, "Implicit differentiation by
        perturbation", 2010).
        """
        window_features = batch.windows()
        has_previous = batch.continues()
        line_weights = batch.shares()

        def compute_loss_and_gradient(
            parameters: np.ndarray,
        ) -> tuple[float, np.ndarray]:
            unary = window_features @ parameters[:-1]
            couplings = has_previous * parameters[-1]
            marginals = compute_marginals(unary, couplings)
            scores = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * batch.totals(
                line_weights * marginals
            )
            loss = -(labels @ np.log(scores) + (1 - labels) @ np.log(1 - scores))

            marginal_gradient = ((scores - labels) / (scores * (1 - scores)))[
                batch.owners
            ] * line_weights
            epsilon = _FINITE_DIFFERENCE_STEP / np.abs(marginal_gradient).max(
                initial=1.0
            )
            unary_gradient = (
                compute_marginals(unary + epsilon * marginal_gradient, couplings)
                - marginals
            ) / epsilon
            perturbed_marginals = compute_marginals(
                unary, couplings + _FINITE_DIFFERENCE_STEP * has_previous
            )
            coupling_gradient = (
                marginal_gradient
                @ (perturbed_marginals - marginals)
                / _FINITE_DIFFERENCE_STEP
            )
            gradient = (1 - 2 * _LABEL_NOISE) * np.append(
                unary_gradient @ window_features, coupling_gradient
            )
            return (
                loss + l2_penalty / 2 * (parameters @ parameters),
                gradient + l2_penalty * parameters,
            )

        parameters = minimise(
            compute_loss_and_gradient,
            np.zeros(window_features.shape[1] + 1),
            max_steps=60,
            tolerance=1e-4,
        )
        return cls(parameters[:-1], parameters[-1])

    def line_scores(self, batch: ChainBatch) -> np.ndarray:
        """Return the marginal probability that each line is good."""
        return compute_marginals(
            batch.windows() @ self.weights, batch.continues() * self.coupling
        )

    def document_scores(self, batch: ChainBatch) -> np.ndarray:
        """Return each document's length-weighted mean line score, or 0 if it has no lines."""
        return np.minimum(batch.totals(batch.shares() * self.line_scores(batch)), 1.0)


def compute_marginals(unary: np.ndarray, couplings: np.ndarray) -> np.ndarray:
    """Run forward-backward inference. ``couplings[t]`` links lines t-1 and t; 0 starts a chain."""
    unary_potentials = np.exp(np.clip(unary, -_MAX_LOG_POTENTIAL, _MAX_LOG_POTENTIAL))
    pairwise_potentials = np.exp(
        np.clip(couplings, -_MAX_LOG_POTENTIAL, _MAX_LOG_POTENTIAL)
    )
    transitions = np.array(
        [
            [pairwise_potentials, unary_potentials],
            [np.ones(len(unary)), pairwise_potentials * unary_potentials],
        ]
    )
    forward = _prefix_products(transitions).sum(axis=0)
    backward = np.ones_like(forward)
    backward[:, :-1] = _prefix_products(transitions.swapaxes(0, 1)[..., :0:-1]).sum(
        axis=0
    )[:, ::-1]
    joint = forward * backward
    return joint[1] / joint.sum(axis=0)


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Return the cumulative matrix products along the last axis, each up to a scale factor."""
    count = matrices.shape[-1]
    products = matrices.copy()
    if count > 1:
        pair_products = _prefix_products(
            _normalised_matmul(matrices[..., :-1:2], matrices[..., 1::2])
        )
        products[..., 1::2] = pair_products
        products[..., 2::2] = _normalised_matmul(
            pair_products[..., : (count - 1) // 2], matrices[..., 2::2]
        )
    return products


def _normalised_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[0] + left[:, 1:] * right[1]
    return product / product.sum(axis=(0, 1))
