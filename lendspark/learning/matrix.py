"""A design matrix block with the three matrix products needed for model fitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lendspark.learning.sparse import SparseVector

# Up to this width, storing a dense Hessian is cheaper than tracking its nonzero entries.
DENSE_WIDTH = 512


class DesignMatrix(NamedTuple):
    """A design matrix with sparse indicators, so the cost per row is independent of category cardinality.

    `numbers` holds the leading dense columns, the first of which is all ones. For each categorical feature,
    `indicators` holds the index of each row's active column, or 0 if there is none.
    """

    numbers: np.ndarray
    indicators: np.ndarray
    width: int

    def rows_where(self, mask: np.ndarray) -> DesignMatrix:
        return DesignMatrix(
            self.numbers.compress(mask, axis=1),
            self.indicators.compress(mask, axis=1),
            self.width,
        )

    def times(self, coefs: np.ndarray) -> np.ndarray:
        """Compute X b, accumulating feature by feature so that identical rows get identical results."""
        product = sum(coef * values for coef, values in zip(coefs, self.numbers))
        indicator_coefs = np.append(0.0, coefs[1:])
        for cols in self.indicators:
            product += indicator_coefs.take(cols)
        return product

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted column sums X' w."""
        sums = np.zeros(self.width)
        np.add.at(sums, self.indicators.ravel(), np.tile(weights, len(self.indicators)))
        sums[: len(self.numbers)] = self.numbers @ weights
        return sums

    def cross_products(self, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted Gram matrix X' diag(w) X."""
        flat_upper = np.zeros(self.width**2)
        tiled_weights = np.tile(weights, len(self.indicators))
        for position, cols in enumerate(self.indicators):
            pair_indices = (cols * self.width + self.indicators[position + 1 :]).ravel()
            np.add.at(flat_upper, pair_indices, tiled_weights[: pair_indices.size])
        upper = flat_upper.reshape(self.width, self.width)
        gram = upper + upper.T
        dense_rows = np.array(
            [self.column_sums(weights * values) for values in self.numbers]
        )
        np.fill_diagonal(gram, dense_rows[0])
        gram[: len(dense_rows)], gram[:, : len(dense_rows)] = dense_rows, dense_rows.T
        return gram

    def sparse_cross_products(self) -> Callable[[np.ndarray], SparseVector]:
        """Return a function mapping w to the upper triangle of X' diag(w) X, limited to entries this block affects."""
        n_dense = len(self.numbers)
        pairs = list(self._pair_cells())
        active_cols = np.union1d(
            np.arange(n_dense), np.flatnonzero(np.bincount(self.indicators.ravel()))
        )
        dense_indices = (np.arange(n_dense)[:, None] * self.width + active_cols).ravel()
        indices = np.concatenate(
            [dense_indices, *(pair_indices for _, pair_indices in pairs)]
        )
        is_dense = np.arange(len(indices)) < len(dense_indices)
        # Pairs with an inactive indicator map to row 0 or column 0 and must be excluded from the upper triangle.
        upper = np.flatnonzero(
            (indices // self.width <= indices % self.width)
            & (is_dense | (indices >= self.width))
        )
        upper = upper[np.argsort(indices[upper])]

        def compute_products(weights: np.ndarray) -> SparseVector:
            dense_sums = [
                self.column_sums(weights * values)[active_cols]
                for values in self.numbers
            ]
            pair_sums = [
                np.bincount(codes, weights, len(pair_indices))
                for codes, pair_indices in pairs
            ]
            sums = np.concatenate([*dense_sums, *pair_sums])
            selected = upper[(is_dense | (sums != 0))[upper]]
            return SparseVector(indices[selected], sums[selected])

        return compute_products

    def _pair_cells(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield dictionary-encoded flat matrix indices for each categorical feature with itself and each later one.

        Each item is (per-row codes, dictionary). Most pairs have fewer category combinations than there are rows,
        in which case enumerating all combinations avoids hashing the rows.
        """
        factorized = [_factorize(cols) for cols in self.indicators]
        for position, (codes, cols) in enumerate(factorized):
            yield codes, cols * (self.width + 1)
            for other_codes, other_cols in factorized[position + 1 :]:
                if len(cols) * len(other_cols) <= len(codes):
                    grid = np.add.outer(cols * self.width, other_cols)
                    yield codes * len(other_cols) + other_codes, grid.ravel()
                else:
                    yield _factorize(cols[codes] * self.width + other_cols[other_codes])


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values`, returning the integer codes and the distinct values."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.intp), encoded.dictionary.to_numpy()
