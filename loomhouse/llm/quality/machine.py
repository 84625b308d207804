"""A factorisation machine for binary classification (Rendle, ICDM 2010).

Each feature has a linear weight and a low-dimensional latent vector, and pairwise interactions are dot products
of those vectors. The sum over all pairs is half of (square of the sum - sum of the squares), so scoring is
linear in the number of features in a document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from loomhouse.llm.arrays import (
    lengths_to_offsets,
    value_indices_for_rows,
    parent_row_indices,
    row_sums,
)
from loomhouse.llm.optimiser import Adam
from loomhouse.llm.quality.features import NUM_FEATURES, SparseFeatures

_BATCH_ROWS = 128
_STEPS = 300
# L2 regularisation keeps the weights of rare words from overfitting to noisy labels.
_LINEAR_PENALTY, _FACTOR_PENALTY = 1e-3, 2e-2


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters: a `bias`, one `linear` weight per feature, and one column of `factors` per feature."""

    bias: np.ndarray
    linear: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        return _sigmoid(self.logits(features)[0])

    def logits(self, features: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and the weighted sums of its features' latent factors."""
        indices, values, offsets = features
        factor_sums = np.array(
            [row_sums(factor[indices] * values, offsets) for factor in self.factors],
            dtype=np.float64,
        )
        squared_norms = (self.factors**2).sum(axis=0)
        unary_terms = row_sums(
            values * (self.linear[indices] - values * squared_norms[indices] / 2),
            offsets,
        )
        return self.bias + unary_terms + (factor_sums**2).sum(axis=0) / 2, factor_sums

    def gradients(
        self, features: SparseFeatures, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean log loss with respect to each parameter."""
        indices, values, offsets = features
        logits, factor_sums = self.logits(features)
        errors = (_sigmoid(logits) - labels) / len(labels)
        rows = parent_row_indices(np.diff(offsets))
        weighted_errors = errors[rows] * values
        num_features = len(self.linear)
        sum_grads = np.array(
            [
                np.bincount(indices, weighted_errors * sums[rows], num_features)
                for sums in factor_sums
            ]
        )
        return {
            "bias": errors.sum(keepdims=True),
            "linear": np.bincount(indices, weighted_errors, num_features),
            "factors": sum_grads
            - self.factors
            * np.bincount(indices, weighted_errors * values, num_features),
        }


def fit(
    features: SparseFeatures, labels: np.ndarray, rank: int = 8, seed: int = 0
) -> FactorisationMachine:
    """Minimise the L2-regularised log loss over random mini-batches. With no rows, the model always predicts 0.5."""
    rng = np.random.default_rng(seed)
    factors = rng.normal(0, 0.05 if len(labels) else 0, (rank, NUM_FEATURES))
    model = FactorisationMachine(np.zeros(1), np.zeros(NUM_FEATURES), factors)
    optimiser = Adam(vars(model), 0.03, _STEPS)
    for _ in range(_STEPS if len(labels) else 0):
        rows = rng.integers(len(labels), size=_BATCH_ROWS)
        gradients = model.gradients(_take_rows(features, rows), labels[rows])
        gradients["linear"] += _LINEAR_PENALTY * model.linear
        gradients["factors"] += _FACTOR_PENALTY * model.factors
        optimiser.step(gradients)
    return model


def _take_rows(features: SparseFeatures, rows: np.ndarray) -> SparseFeatures:
    value_indices = value_indices_for_rows(rows, features.bounds)
    lengths = np.diff(features.bounds)[rows]
    return SparseFeatures(
        features.indices[value_indices],
        features.values[value_indices],
        lengths_to_offsets(lengths),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
