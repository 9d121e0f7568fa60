"""Sparse hashed features and the optimiser shared by the linear models."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from adtally.llm.arrays import mix64, lengths_to_offsets, sum_segments

FEATURE_BITS = 22
SPARSE_ROW = "columns ARRAY<INT>, weights ARRAY<FLOAT>"


def feature_columns(hashes: np.ndarray, namespace: int) -> np.ndarray:
    """Map feature hashes to column indices, salted by ``namespace`` to separate feature types."""
    return (
        mix64(mix64(hashes) + np.uint64(namespace)) >> np.uint64(64 - FEATURE_BITS)
    ).astype(np.int64)


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, features: list[tuple[np.ndarray, np.ndarray]], num_rows: int
    ) -> "SparseRows":
        """Build a count matrix from pairs of row index and column index arrays."""
        flat_indices = np.concatenate(
            [row << FEATURE_BITS | column for row, column in features]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        offsets = lengths_to_offsets(
            np.bincount(flat_indices >> FEATURE_BITS, minlength=num_rows)
        )
        columns = flat_indices & ((1 << FEATURE_BITS) - 1)
        return cls(offsets, columns.astype(np.int32), counts.astype(np.float32))

    @classmethod
    def from_arrow(cls, rows: pa.StructArray) -> "SparseRows":
        columns, values = rows.flatten()
        offsets = lengths_to_offsets(columns.value_lengths().to_numpy())
        return cls(offsets, columns.flatten().to_numpy(), values.flatten().to_numpy())

    def to_arrow(self) -> pa.StructArray:
        offsets = self.offsets.astype(np.int32)
        lists = [
            pa.ListArray.from_arrays(offsets, array)
            for array in (self.columns, self.values)
        ]
        return pa.StructArray.from_arrays(lists, ["columns", "weights"])

    def take(self, row_mask: np.ndarray) -> "SparseRows":
        """Return the rows where ``row_mask`` is true."""
        lengths = np.diff(self.offsets)
        entry_mask = np.repeat(row_mask, lengths)
        return SparseRows(
            lengths_to_offsets(lengths[row_mask]),
            self.columns[entry_mask],
            self.values[entry_mask],
        )

    def project(self, columns: np.ndarray) -> "SparseRows":
        """Select ``columns`` and reindex them from 0 in the given order."""
        index_map = np.zeros(1 << FEATURE_BITS, np.int32)
        index_map[columns] = np.arange(1, len(columns) + 1)
        remapped = index_map[self.columns]
        entry_mask = remapped > 0
        offsets = lengths_to_offsets(sum_segments(entry_mask, self.offsets))
        return SparseRows(offsets, remapped[entry_mask] - 1, self.values[entry_mask])

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = np.zeros(len(self.offsets) - 1)
        non_empty = np.diff(self.offsets) > 0
        terms = weights[self.columns]
        terms *= self.values
        products[non_empty] = np.add.reduceat(terms, self.offsets[:-1][non_empty])
        return products

    def transposed_times(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        terms = np.repeat(row_weights, np.diff(self.offsets))
        terms *= self.values
        return np.bincount(self.columns, terms, minlength=num_columns)


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -scores))


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Run L-BFGS with backtracking on a smooth ``loss_fn`` that returns (loss, gradient)."""
    params, (loss, gradient) = initial_params, loss_fn(initial_params)
    history = deque(maxlen=8)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff / (grad_diff @ grad_diff))
        else:
            direction = direction / max(np.linalg.norm(direction), 1.0)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        for _ in range(40):
            new_loss, new_gradient = loss_fn(params + direction)
            if new_loss <= loss + 1e-4 * (gradient @ direction):
                break
            direction = direction / 2
        else:
            break
        if direction @ (new_gradient - gradient) > 1e-12:
            history.append((direction, new_gradient - gradient))
        improvement = loss - new_loss
        params = params + direction
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * abs(loss):
            break
    return params
