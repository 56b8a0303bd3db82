"""Sparse Hessian storage and Newton step solvers for high-dimensional design matrices.

With thousands of categories, most pairs never co-occur in a row. Omitting those entries changes how the Hessian is
stored and how a step is computed, but not the step itself, so a fit takes the same few passes at any dimension.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from lendspark.errors import SizeLimitError

MAX_CELLS = 2**25

_MAX_ROUNDS = 200
_MAX_GRADIENT_STEPS = 1_000
_SOLVER_TOLERANCE = 1e-12
_STEP_LENGTHS = (1.0, 0.25, 0.05)


@dataclass(frozen=True)
class SparseVector:
    """A sparse vector stored as `values` at sorted `positions`. All other entries are zero."""

    positions: np.ndarray
    values: np.ndarray

    def __add__(self, other: SparseVector | float) -> SparseVector:
        """Add another sparse vector. A scalar is treated as the initial zero of a sum."""
        if not isinstance(other, SparseVector):
            return self
        positions = np.concatenate([self.positions, other.positions])
        order = np.argsort(positions, kind="stable")
        group_starts = np.flatnonzero(np.diff(positions[order], prepend=-1))
        if len(group_starts) > MAX_CELLS:
            raise SizeLimitError(
                f"more than {MAX_CELLS} pairs of terms occur together in the training rows"
            )
        values = np.concatenate([self.values, other.values])[order]
        return SparseVector(
            positions[order[group_starts]], np.add.reduceat(values, group_starts)
        )

    __radd__ = __add__

    def at(self, positions: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.positions, positions)
        return self.values.take(indices, mode="clip") * (
            self.positions.take(indices, mode="clip") == positions
        )

    def tobytes(self) -> bytes:
        return self.positions.tobytes() + self.values.tobytes()

    @classmethod
    def frombuffer(cls, data: bytes) -> SparseVector:
        positions, values = np.frombuffer(data).reshape(2, -1)
        return cls(positions.view(np.int64), values)


class SparseQuadratic:
    """A positive definite Hessian built from one scaled triangle (indexed `row * width + column`) plus a diagonal."""

    def __init__(self, triangle: SparseVector, scale: float, ridge: np.ndarray):
        width = len(ridge)
        rows, columns = np.divmod(triangle.positions, width)
        values = scale * triangle.values
        is_off_diag = rows != columns
        diag_indices = np.arange(width)
        self._diagonal = ridge + np.bincount(
            rows[~is_off_diag], values[~is_off_diag], width
        )
        symmetric_rows = np.concatenate(
            [columns[is_off_diag], diag_indices, rows[is_off_diag]]
        )
        order = np.argsort(symmetric_rows, kind="stable")
        self._columns = np.concatenate(
            [rows[is_off_diag], diag_indices, columns[is_off_diag]]
        )[order]
        self._values = np.concatenate(
            [values[is_off_diag], self._diagonal, values[is_off_diag]]
        )[order]
        self._offsets = np.searchsorted(symmetric_rows[order], np.arange(width + 1))

    def minimise(
        self, gradient: np.ndarray, origin: np.ndarray, l1: float, tol: float
    ) -> np.ndarray:
        """Minimise the quadratic with the given gradient at `origin`, plus an L1 penalty of strength `l1`.

        Conjugate gradient updates the non-zero coefficients until no sign changes. Coordinate descent then expands
        the active set. The two alternate until the improvement is below `tol` (More and Toraldo 1991).
        """
        if not l1:
            return origin - self._solve(gradient, np.ones(len(origin), bool))

        def objective(point: np.ndarray) -> float:
            step = point - origin
            return (
                step @ (gradient + self._times(step) / 2)
                + l1 * (abs(point) - abs(origin)).sum()
            )

        point, loss = origin.copy(), 0.0
        for _ in range(_MAX_ROUNDS):
            signs = np.sign(point)
            subgradient = gradient + self._times(point - origin) + l1 * signs
            step = -self._solve(subgradient, signs != 0)
            projected_points = (
                signs * np.maximum(signs * (point + length * step), 0)
                for length in _STEP_LENGTHS
            )
            point = min(
                self._best_on_line(point, step, subgradient, l1),
                *projected_points,
                key=objective,
            )
            if np.array_equal(np.sign(point), signs):
                for rows in self._independent_rows:
                    rho = (
                        self._diagonal[rows] * point[rows]
                        - gradient[rows]
                        - self._times(point - origin, rows)
                    )
                    point[rows] = (rho - np.clip(rho, -l1, l1)) / self._diagonal[rows]
                prev_loss, loss = loss, objective(point)
                if np.array_equal(np.sign(point), signs) or prev_loss - loss <= max(
                    tol / 100, -1e-4 * loss
                ):
                    break
        return point + 0.0

    def _best_on_line(
        self, point: np.ndarray, step: np.ndarray, subgradient: np.ndarray, l1: float
    ) -> np.ndarray:
        """Run an exact line search along `step`. The derivative jumps up wherever a coefficient crosses zero."""
        curvature = step @ self._times(step)
        if curvature <= 0:
            return point
        crossing = np.flatnonzero(point * step < 0)
        crossing = crossing[np.argsort(-point[crossing] / step[crossing])]
        breakpoints = -point[crossing] / step[crossing]
        stationary_points = (
            -(
                subgradient @ step
                + np.append(0, np.cumsum(2 * l1 * abs(step[crossing])))
            )
            / curvature
        )
        step_size = np.minimum(stationary_points, np.append(breakpoints, np.inf)).max()
        best = point + step_size * step
        best[crossing[breakpoints == step_size]] = 0.0
        return best

    def _times(self, vector: np.ndarray, rows: slice = slice(None)) -> np.ndarray:
        start, end, _ = rows.indices(len(vector))
        entries = slice(self._offsets[start], self._offsets[end])
        products = self._values[entries] * vector.take(self._columns[entries])
        return np.add.reduceat(products, self._offsets[start:end] - entries.start)

    def _solve(self, rhs: np.ndarray, is_free: np.ndarray) -> np.ndarray:
        """Solve for the free variables with Jacobi-preconditioned conjugate gradient. The others stay zero."""
        solution = np.zeros(len(rhs))
        residual = rhs * is_free
        direction = residual / self._diagonal
        error = initial_error = residual @ direction
        for _ in range(_MAX_GRADIENT_STEPS):
            hessian_product = self._times(direction) * is_free
            if (
                error <= _SOLVER_TOLERANCE * initial_error
                or direction @ hessian_product <= 0
            ):
                break
            step_size = error / (direction @ hessian_product)
            solution += step_size * direction
            residual -= step_size * hessian_product
            prev_error = error
            error = residual @ (residual / self._diagonal)
            direction = residual / self._diagonal + error / prev_error * direction
        return solution

    @cached_property
    def _independent_rows(self) -> list[slice]:
        """Runs of uncoupled terms, such as one feature's categories, which coordinate descent updates as a block."""
        rows = np.repeat(np.arange(len(self._diagonal)), np.diff(self._offsets))
        last_lower_columns = np.maximum.reduceat(
            np.where(self._columns < rows, self._columns, -1), self._offsets[:-1]
        )
        starts = [0]
        for row, column in enumerate(last_lower_columns.tolist()):
            if column >= starts[-1]:
                starts.append(row)
        return [slice(*bounds) for bounds in pairwise([*starts, len(self._diagonal)])]
