"""A second-order factorisation machine for binary classification, as in Rendle (2010).

Each feature has a linear weight and a latent factor vector, and the interaction of two features is
the dot product of their vectors. The sum over all pairs equals half the difference between the
square of the sum and the sum of squares, so scoring a row is linear in its number of features.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from matchlake.llm.batches import sizes_to_offsets, ranges

_BATCH_ROWS = 64
_WEIGHT_RATE, _FACTOR_RATE = 0.3, 0.03
_WEIGHT_DECAY = 1e-3
_INIT_SCALE = 0.01
_ADAGRAD_EPSILON = 1e-4


class SparseRows(NamedTuple):
    """A sparse feature matrix in CSR format. Every row must have at least one feature."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entries = ranges(self.bounds[row_indices], sizes)
        return SparseRows(
            sizes_to_offsets(sizes), self.features[entries], self.values[entries]
        )

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum by row along the last axis, which has one element per stored entry."""
        return np.add.reduceat(entries, self.bounds[:-1], axis=-1)


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with linear ``weights`` and a ``factors`` matrix with one column per feature."""

    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        margins = rows.sums(self.weights[rows.features] * rows.values)
        for factor in self.factors:
            terms = factor[rows.features] * rows.values
            margins += (rows.sums(terms) ** 2 - rows.sums(terms**2)) / 2
        return (1 + np.tanh(margins.astype(np.float64) / 2)) / 2


def fit_machine(
    rows: SparseRows, labels: np.ndarray, features: int, rank: int, steps: int
) -> FactorisationMachine:
    """Minimise log loss with mini-batch AdaGrad. With no training rows, every score is 0.5."""
    rng = np.random.default_rng(0)
    # Row 0 holds the linear weights; the remaining rows hold the latent factors.
    parameters = np.zeros((1 + rank, features), dtype=np.float32)
    seen_features = np.unique(rows.features)
    parameters[1:, seen_features] = rng.normal(
        0, _INIT_SCALE, (rank, len(seen_features))
    )
    model = FactorisationMachine(parameters[0], parameters[1:])
    learning_rates = np.array([[_WEIGHT_RATE], *[[_FACTOR_RATE]] * rank])
    squared_grad_sum = np.full_like(parameters, _ADAGRAD_EPSILON)

    for _ in range(steps if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = rows.take(batch_indices)
        sizes = np.diff(batch.bounds)
        errors = (model.probabilities(batch) - labels[batch_indices]) / _BATCH_ROWS
        entry_grads = np.repeat(errors, sizes) * batch.values
        terms = model.factors.take(batch.features, axis=1) * batch.values
        cross_terms = np.repeat(batch.sums(terms), sizes, axis=1) - terms
        active, inverse = np.unique(batch.features, return_inverse=True)
        gradient = np.stack(
            [np.bincount(inverse, entry_grads * term) for term in (1, *cross_terms)]
        )
        gradient += _WEIGHT_DECAY * parameters[:, active]
        squared_grad_sum[:, active] += gradient**2
        parameters[:, active] -= (
            learning_rates * gradient / np.sqrt(squared_grad_sum[:, active])
        )
    return model
