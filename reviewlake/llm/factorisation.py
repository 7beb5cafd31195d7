"""A second-order factorisation machine with a logistic link, over hashed sparse features.

Each feature has a weight and a short vector of latent factors, and the interaction of two features is the dot product
of their vectors. The sum over all pairs is half of (the square of the sum minus the sum of the squares), so the cost
per row is linear rather than quadratic in its number of features.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reviewlake.functions.hashing import SEED
from reviewlake.llm import ragged

BATCH_ROWS = 64


class SparseFeatures(NamedTuple):
    """A COO sparse matrix with ``size`` rows. Entry ``i`` has row ``rows[i]`` and feature hash ``keys[codes[i]]``."""

    size: int
    keys: np.ndarray
    rows: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, size: int, keys: np.ndarray, rows: np.ndarray, codes: np.ndarray
    ) -> SparseFeatures:
        """Build a matrix of occurrence counts, with one entry per row and distinct key."""
        keys, inverse = np.unique(keys, return_inverse=True)
        entries, counts = np.unique(
            rows.astype(np.int64) << 32 | inverse[codes], return_counts=True
        )
        return cls(
            size,
            keys,
            (entries >> 32).astype(np.int32),
            entries.astype(np.int32),
            counts.astype(np.float32),
        )

    def beside(self, *others: SparseFeatures) -> SparseFeatures:
        """Horizontally stack this matrix with ``others``, which must describe the same rows."""
        offsets = accumulate(
            (len(other.keys) for other in others), initial=len(self.keys)
        )
        shifted = [
            other._replace(codes=other.codes + offset)[1:]
            for other, offset in zip(others, offsets, strict=False)
        ]
        return SparseFeatures(
            self.size, *map(np.concatenate, zip(self[1:], *shifted, strict=True))
        )

    def within(self, vocabulary: np.ndarray) -> SparseFeatures:
        """Keep only the features in the sorted ``vocabulary``, replacing their keys with vocabulary indices."""
        indices = ragged.find(vocabulary, self.keys)
        matched = np.flatnonzero((indices >= 0)[self.codes])
        codes = (np.cumsum(indices >= 0, dtype=np.int32) - 1)[self.codes[matched]]
        return SparseFeatures(
            self.size,
            indices[indices >= 0],
            self.rows[matched],
            codes,
            self.values[matched],
        )

    def by_row(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, values, self.size)

    def by_key(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.codes, values, len(self.keys))


class TrainingConfig(NamedTuple):
    """Hyperparameters for mini-batch Adagrad, which runs for ``epochs`` epochs but at least ``min_steps`` steps."""

    factors: int = 4
    epochs: int = 3
    min_steps: int = 300
    learning_rate: float = 0.2
    factor_rate: float = 0.06
    weight_decay: float = 3e-4
    factor_decay: float = 1e-3
    min_documents: int = 3


class FactorisationMachine(NamedTuple):
    """Model parameters: a bias and the sorted feature hashes, each with a weight and a column of ``factors``."""

    keys: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return each row's probability of label 1. ``features`` must be mapped to the model's keys by ``within``."""
        return self._forward(features)[0]

    def gradients(
        self, features: SparseFeatures, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the mean log loss gradients for the bias and for the weights and factors of the active features."""
        predicted, factor_sums = self._forward(features)
        errors = (predicted - labels) / features.size
        entry_grads = errors[features.rows] * features.values
        self_terms = self.factors[:, features.keys] * features.by_key(
            entry_grads * features.values
        )
        sum_terms = np.array(
            [
                features.by_key(entry_grads * total[features.rows])
                for total in factor_sums
            ]
        ).reshape(self_terms.shape)
        return errors.sum(), features.by_key(entry_grads), sum_terms - self_terms

    def _forward(self, features: SparseFeatures) -> tuple[np.ndarray, list[np.ndarray]]:
        codes = features.codes
        values = features.values
        factors = self.factors[:, features.keys]
        linear = features.by_row(self.weights[features.keys][codes] * values)
        factor_sums = [features.by_row(factor[codes] * values) for factor in factors]
        sum_of_squares = features.by_row(
            np.square(factors).sum(axis=0)[codes] * np.square(values)
        )
        logits = (
            self.bias
            + linear
            + (sum(np.square(total) for total in factor_sums) - sum_of_squares) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


def split_into_batches(sample: pa.Table) -> list[pa.RecordBatch]:
    starts = range(0, len(sample), BATCH_ROWS)
    return [
        sample.slice(start, BATCH_ROWS).combine_chunks().to_batches()[0]
        for start in starts
    ]


def find_frequent_keys(batches: Sequence[SparseFeatures], min_rows: int) -> np.ndarray:
    """Return the sorted keys that occur in at least ``min_rows`` rows."""
    occurrences = [np.empty(0, np.uint64)]
    for batch in batches:
        row_counts = np.bincount(batch.codes, minlength=len(batch.keys))
        occurrences.append(
            np.repeat(batch.keys, np.minimum(row_counts, max(min_rows, 1)))
        )
    keys, row_counts = np.unique(np.concatenate(occurrences), return_counts=True)
    return keys[row_counts >= min_rows]


def fit(
    keys: np.ndarray,
    batches: Sequence[SparseFeatures],
    sample: pa.Table,
    fitting: TrainingConfig,
) -> FactorisationMachine:
    """Fit a factorisation machine to a labelled sample.

    ``batches`` holds the features of each batch from :func:`split_into_batches`, mapped to ``keys`` by ``within``.
    The sample is class-balanced, so after training the bias is corrected to the class prior of all labelled rows. A
    single-class sample gives a model that always predicts the smoothed fraction of label 1; an empty one gives 0.5.
    """
    rng = np.random.default_rng(SEED)
    factors = rng.normal(0, 0.02, (fitting.factors, len(keys))).astype(np.float32)
    model = FactorisationMachine(
        keys, np.zeros(1), np.zeros(len(keys), np.float32), factors
    )
    labels = sample["label"].to_numpy()
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all():
        return model._replace(
            bias=np.diff(np.log(class_counts + 1)), factors=factors * 0
        )

    accumulators = [np.full_like(param, 1e-4) for param in model[1:]]
    rates = (fitting.learning_rate, fitting.learning_rate, fitting.factor_rate)
    decays = (0.0, fitting.weight_decay, fitting.factor_decay)
    for _ in range(max(fitting.epochs, -(-fitting.min_steps // len(batches)))):
        for batch_index in rng.permutation(len(batches)):
            batch = batches[batch_index]
            gradients = model.gradients(
                batch, labels[batch_index * BATCH_ROWS :][:BATCH_ROWS]
            )
            param_groups = zip(
                model[1:],
                ([0], batch.keys, batch.keys),
                gradients,
                accumulators,
                rates,
                decays,
                strict=True,
            )
            for param, indices, gradient, accumulator, rate, decay in param_groups:
                regularised_grad = gradient + decay * param[..., indices]
                accumulator[..., indices] += np.square(regularised_grad)
                param[..., indices] -= (
                    rate * regularised_grad / np.sqrt(accumulator[..., indices])
                )

    population_counts = (
        np.bincount(labels, sample["population"].to_numpy()) / class_counts
    )
    return model._replace(
        bias=model.bias + np.diff(np.log(population_counts / class_counts))
    )
