"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

The score of a labelling is the sum of the `unary_scores` of all positive items, plus `agreement` for each pair of
adjacent items with the same label. Sequences are rows of a ragged array.
"""

from typing import NamedTuple

import numpy as np

from feedloom.llm.arrays import offsets_to_row_indices, sigmoid

_MAX_EVIDENCE = 30.0
_MAX_AGREEMENT = 10.0
_EPSILON = 1e-4
_MIN_PROBABILITY = 1e-4


class LinearChainModel(NamedTuple):
    """Feature weights for the unary scores, and the pairwise score for adjacent items with the same label."""

    weights: np.ndarray
    agreement: float


def compute_marginals(
    unary_scores: np.ndarray, agreement: float, offsets: np.ndarray
) -> np.ndarray:
    """Return each item's marginal probability of the positive label, using the forward-backward algorithm."""
    unary_scores = np.clip(unary_scores, -_MAX_EVIDENCE, _MAX_EVIDENCE)
    forward = _forward(unary_scores, agreement, offsets)
    backward = _forward(unary_scores[::-1], agreement, offsets[-1] - offsets[::-1])[
        ::-1
    ]
    return sigmoid(forward + backward - unary_scores)


def _forward(
    unary_scores: np.ndarray, agreement: float, offsets: np.ndarray
) -> np.ndarray:
    """Return each item's log odds given the sequence up to and including that item.

    Forward weights are prefix products of 2 x 2 transition matrices. A parallel prefix scan computes them in
    log(length) array operations, whereas a loop over positions would need one step per line of the longest text.
    """
    positions = np.arange(len(unary_scores)) - offsets[offsets_to_row_indices(offsets)]
    transitions = np.where(
        positions[:, None, None] > 0, np.exp(agreement * np.eye(2)), 1.0
    )
    transitions[:, :, 1] *= np.exp(unary_scores)[:, None]
    stride = 1
    while (active := np.flatnonzero(positions >= stride)).size:
        product = transitions[active - stride] @ transitions[active]
        transitions[active] = product / product.max(axis=(1, 2), keepdims=True)
        stride *= 2
    return np.log(transitions[:, 0, 1] / transitions[:, 0, 0])


def fit(
    features: np.ndarray,
    item_weights: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    l2: float,
    max_iter: int,
) -> LinearChainModel:
    """Fit the CRF to sequence-level labels, modelling P(label 1) as the sum of marginals weighted by `item_weights`.

    Item labels are latent, so a positive sequence may contain negative items. The L2-regularised likelihood is
    maximised by Fisher scoring. Sequences must be non-empty.
    """

    def pool_marginals(marginals: np.ndarray) -> np.ndarray:
        return _MIN_PROBABILITY + (1 - 2 * _MIN_PROBABILITY) * np.add.reduceat(
            item_weights * marginals, offsets[:-1]
        )

    def loss(theta: np.ndarray) -> float:
        if abs(theta[-1]) > _MAX_AGREEMENT:
            return np.inf
        probs = pool_marginals(
            compute_marginals(features @ theta[:-1], theta[-1], offsets)
        )
        return l2 / 2 * theta @ theta - np.log(np.where(labels, probs, 1 - probs)).sum()

    theta = np.zeros(features.shape[1] + 1)
    for _ in range(max_iter):
        unary_scores = features @ theta[:-1]
        agreement = theta[-1]
        marginals = compute_marginals(unary_scores, agreement, offsets)
        probs = pool_marginals(marginals)
        # Derivatives of marginals are covariances, hence symmetric: one finite difference along `item_weights` suffices.
        d_unary = (
            compute_marginals(
                unary_scores + _EPSILON * item_weights, agreement, offsets
            )
            - marginals
        ) / _EPSILON
        d_agreement = (
            pool_marginals(
                compute_marginals(unary_scores, agreement + _EPSILON, offsets)
            )
            - probs
        ) / _EPSILON
        jacobian = np.column_stack(
            [np.add.reduceat(d_unary[:, None] * features, offsets[:-1]), d_agreement]
        )
        scaled_jacobian = jacobian / (probs * (1 - probs))[:, None]
        fisher_information = scaled_jacobian.T @ jacobian + l2 * np.eye(len(theta))
        step = np.linalg.solve(
            fisher_information, scaled_jacobian.T @ (labels - probs) - l2 * theta
        )
        target_loss = loss(theta) * (1 - 1e-4)
        next_theta = next(
            (
                theta + step / 2**i
                for i in range(8)
                if loss(theta + step / 2**i) < target_loss
            ),
            None,
        )
        if next_theta is None:
            break
        theta = next_theta
    return LinearChainModel(theta[:-1], float(theta[-1]))
