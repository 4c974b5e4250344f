"""Utilities shared by the trained models: an optimiser and a sparse feature matrix."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BAG_DDL = "features array<int>, values array<float>"


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    gradient_fn: Callable[..., Sequence[np.ndarray]],
    initial_params: Sequence[np.ndarray],
    steps: int,
    learning_rate: float,
) -> list[np.ndarray]:
    """Run full-batch Adam with linear learning rate decay. The result is deterministic."""
    params = [param.copy() for param in initial_params]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in initial_params]
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            params, gradient_fn(*params), moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
    return params


@dataclass(frozen=True)
class SparseFeatureMatrix:
    """A sparse text-by-feature matrix in coordinate (COO) format. Duplicate entries are additive."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    n_rows: int

    def summed(self) -> SparseFeatureMatrix:
        """Return an equivalent matrix with duplicate entries summed, sorted by row."""
        cells, inverse = np.unique_inverse(
            self.rows.astype(np.int64) << 32 | self.features
        )
        return SparseFeatureMatrix(
            cells >> 32,
            cells & 0xFFFFFFFF,
            np.bincount(inverse, self.values),
            self.n_rows,
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> SparseFeatureMatrix:
        """Build a matrix from an Arrow table with the ``BAG_DDL`` columns."""
        features, values = (
            table[name].combine_chunks() for name in ("features", "values")
        )
        coo_arrays = (
            features.value_parent_indices(),
            features.flatten(),
            values.flatten(),
        )
        return cls(*(column.to_numpy() for column in coo_arrays), len(table))

    def by_row(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the ``BAG_DDL`` columns of each row. Requires a ``summed`` matrix."""
        row_offsets = np.searchsorted(self.rows, np.arange(1, self.n_rows))
        features = self.features.astype(np.int32)
        values = self.values.astype(np.float32)
        return zip(
            np.split(features, row_offsets), np.split(values, row_offsets), strict=True
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.features] * self.values, self.n_rows)

    def transposed_times(self, errors: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(self.features, errors[self.rows] * self.values, n_features)
