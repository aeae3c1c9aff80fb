"""Sparse logistic regression with a penalty on the logit differences of paired examples."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from editstream.llm.batches import (
    to_list_array,
    get_list_lengths,
    lengths_to_offsets,
    flatten_lists,
)


@dataclass(frozen=True)
class CooMatrix:
    """A sparse matrix in coordinate (COO) format."""

    SCHEMA = "columns array<int>, values array<float>"

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
    ) -> CooMatrix:
        """Build a matrix of occurrence counts for each (row, column) coordinate."""
        flat_indices, counts = np.unique(rows * shape[1] + columns, return_counts=True)
        return cls(*np.divmod(flat_indices, shape[1]), counts, shape)

    @classmethod
    def from_arrow(cls, table: pa.Table, n_cols: int) -> CooMatrix:
        rows = np.repeat(
            np.arange(len(table), dtype=np.int32), get_list_lengths(table["columns"])
        )
        columns = flatten_lists(table["columns"])
        values = flatten_lists(table["values"])
        return cls(rows, columns, values, (len(table), n_cols))

    def to_arrow(self) -> dict[str, pa.Array]:
        order = np.argsort(self.rows, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self.rows, minlength=self.shape[0]))
        return {
            "columns": to_list_array(offsets, self.columns[order].astype(np.int32)),
            "values": to_list_array(offsets, self.values[order].astype(np.float32)),
        }

    def map(self, func: Callable[[np.ndarray], np.ndarray]) -> CooMatrix:
        return replace(self, values=func(self.values))

    def with_columns(self, *dense_cols: np.ndarray) -> CooMatrix:
        n_rows, n_cols = self.shape
        columns, rows = np.divmod(np.arange(n_rows * len(dense_cols)), n_rows)
        return CooMatrix(
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, n_cols + columns]),
            np.concatenate([self.values, *dense_cols]),
            (n_rows, n_cols + len(dense_cols)),
        )

    def minus(self, other: CooMatrix) -> CooMatrix:
        n_cols = self.shape[1]
        flat_indices = np.concatenate(
            [mat.rows * n_cols + mat.columns for mat in (self, other)]
        )
        indices, inverse = np.unique(flat_indices, return_inverse=True)
        values = np.bincount(inverse, np.concatenate([self.values, -other.values]))
        return CooMatrix(
            *np.divmod(indices[values != 0], n_cols), values[values != 0], self.shape
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        products = self.values * vector[self.columns]
        return np.bincount(self.rows, products, self.shape[0]).astype(float, copy=False)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        products = self.values * vector[self.rows]
        return np.bincount(self.columns, products, self.shape[1]).astype(
            float, copy=False
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_with_logit_pairing(
    features: CooMatrix,
    labels: np.ndarray,
    pair_diffs: CooMatrix,
    pair_weights: np.ndarray,
    l1: float = 0.3,
    l2: float = 0.01,
    n_steps: int = 400,
) -> np.ndarray:
    """Minimize log loss + sum(pair_weight * (pair_diff . w)^2) + l1 |w| + l2 w^2 / 2.

    The last column is the constant 1. Its weight, the intercept, is exempt from `l1` and has a
    negative prior, so the model predicts class 0 without evidence. Uses accelerated proximal
    gradient descent (FISTA; Beck and Teboulle, 2009) with a safe per-coordinate step size.
    """

    def bound_curvature(
        matrix: CooMatrix, row_weights: np.ndarray | float
    ) -> np.ndarray:
        abs_matrix = matrix.map(np.abs)
        return abs_matrix.transposed_times(
            row_weights * abs_matrix.times(np.ones(matrix.shape[1]))
        )

    step_sizes = 1 / (
        bound_curvature(features, 0.25)
        + bound_curvature(pair_diffs, 2 * pair_weights)
        + l2
    )
    shrinkage = l1 * step_sizes
    prior = np.zeros(features.shape[1])
    shrinkage[-1], prior[-1] = 0, -2
    weights = lookahead = prior
    for step in range(n_steps):
        gradient = features.transposed_times(
            sigmoid(features.times(lookahead)) - labels
        )
        gradient += pair_diffs.transposed_times(
            2 * pair_weights * pair_diffs.times(lookahead)
        )
        new_weights = lookahead - step_sizes * (gradient + l2 * (lookahead - prior))
        new_weights -= np.clip(new_weights, -shrinkage, shrinkage)
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights
