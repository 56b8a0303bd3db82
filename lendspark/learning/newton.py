"""Newton solver for penalised logistic regression: per-block loss aggregation and the coefficient update.

Updates are proximal Newton steps (Lee, Sun and Saunders 2014). With an L1 penalty, each subproblem is solved exactly
by an active-set method (Osborne, Presnell and Turlach 2000), so inactive coefficients are exactly zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lendspark.errors import FitError
from lendspark.learning.encoding import MatrixLayout
from lendspark.learning.matrix import DENSE_WIDTH, DesignMatrix
from lendspark.learning.sparse import SparseQuadratic, SparseVector
from lendspark.model import Penalty

MAX_ITERATIONS = 2_000

# A fit converges when the predicted decrease falls below this fraction of the objective's scale. The scale is
# capped so that coefficients of rare categories still converge on very large tables.
TOLERANCE = 1e-10
_LARGEST_SCALE = 1e4

# Each coefficient's change per step is limited to this value or twice the largest coefficient, whichever is greater.
_TRUST_RADIUS = 10.0

# The Hessian is the most expensive aggregate, so a row's contribution is reused from a similar fit while it is within
# this relative error. The same bound then holds for the full Hessian, which affects the iterates but not the minimum.
_CURVATURE_SLACK = 0.05

_BLOCK_ROWS = 10_000
_COORDINATE_SWEEPS = 3
_SUFFICIENT_DECREASE = 1e-4
_ROUNDING_NOISE = 1e-12


class LogLoss(NamedTuple):
    """Total weighted log loss with its gradient and Hessian. A wide Hessian is stored as one sparse triangle."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray | SparseVector

    def pack(self) -> np.ndarray | SparseVector:
        """Flatten into a vector that can be summed across blocks. Only one triangle of the Hessian is stored."""
        prefix = np.append(self.value, self.gradient)
        if isinstance(self.hessian, SparseVector):
            positions = np.append(
                np.arange(len(prefix)), len(prefix) + self.hessian.positions
            )
            return SparseVector(positions, np.append(prefix, self.hessian.values))
        return np.append(prefix, self.hessian[np.tri(len(self.gradient), dtype=bool)])

    @classmethod
    def unpack(cls, packed: np.ndarray | SparseVector, width: int) -> LogLoss:
        if isinstance(packed, SparseVector):
            hessian = SparseVector(
                packed.positions[1 + width :] - (1 + width), packed.values[1 + width :]
            )
            return cls(float(packed.values[0]), packed.values[1 : 1 + width], hessian)
        hessian = np.empty((width, width))
        tril_mask = np.tri(width, dtype=bool)
        hessian[tril_mask] = hessian.T[tril_mask] = packed[1 + width :]
        return cls(float(packed[0]), packed[1 : 1 + width], hessian)


class Block(NamedTuple):
    """A block of design matrix rows, sized to fit in the CPU cache."""

    matrix: DesignMatrix
    labels: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray | float

    def log_losses(self, points: np.ndarray) -> Iterator[LogLoss]:
        """Yield the log loss and its derivatives for each coefficient vector (row) in `points`."""
        signs = 1.0 - 2.0 * self.labels
        hessian_fn = (
            self.matrix.sparse_cross_products()
            if self.matrix.width > DENSE_WIDTH
            else self._dense_hessians()
        )
        for point in points:
            neg_margin = (self.matrix.times(point) + self.offsets) * signs
            exp_term = np.exp(-np.abs(neg_margin))
            p_max = 1.0 / (1.0 + exp_term)
            value = (np.maximum(neg_margin, 0.0) + np.log1p(exp_term)) @ self.weights
            gradient = self.matrix.column_sums(
                np.where(neg_margin > 0, 1.0, exp_term) * p_max * signs * self.weights
            )
            yield LogLoss(
                value, gradient, hessian_fn(self.weights * exp_term * p_max * p_max)
            )

    def _dense_hessians(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes the Hessian from per-row curvatures, incrementally when that is cheaper."""
        cached_curvature, hessian = np.zeros(len(self.labels)), np.zeros(
            (self.matrix.width, self.matrix.width)
        )

        def compute_hessian(curvature: np.ndarray) -> np.ndarray:
            nonlocal cached_curvature, hessian
            is_stale = abs(curvature - cached_curvature) > _CURVATURE_SLACK * curvature
            if is_stale.mean() > 0.75:
                cached_curvature, hessian = curvature, self.matrix.cross_products(
                    curvature
                )
            elif is_stale.any():
                correction = self.matrix.rows_where(is_stale).cross_products(
                    (curvature - cached_curvature)[is_stale]
                )
                cached_curvature, hessian = (
                    np.where(is_stale, curvature, cached_curvature),
                    hessian + correction,
                )
            return hessian

        return compute_hessian


def iter_design_blocks(
    rows: pa.RecordBatch, layout: MatrixLayout, class_weights: Sequence[float]
) -> Iterator[Block]:
    """Expand encoded rows into blocks. `is_default` is required; `weight` and log-odds `offset` are optional."""
    for start in range(0, rows.num_rows, _BLOCK_ROWS):
        chunk = rows.slice(start, _BLOCK_ROWS)
        labels = chunk["is_default"].to_numpy()
        weights = np.take(class_weights, labels)
        if "weight" in chunk.column_names:
            weights = weights * chunk["weight"].to_numpy()
        offsets = chunk["offset"].to_numpy() if "offset" in chunk.column_names else 0.0
        yield Block(layout.matrix(chunk), labels, weights, offsets)


class NewtonFit:
    """Solver state for one fit. Sum the log loss at `point` over all rows and call `advance`, repeating until `done`.

    `coefs` is the best iterate so far and `objective` its value. Without a penalty, only the log loss is minimised.
    """

    def __init__(
        self,
        penalty: Penalty | None,
        total_weight: float,
        start: np.ndarray,
        tolerance: float = TOLERANCE,
    ):
        self._c = penalty.c_value if penalty else 1.0
        self._l1 = penalty.l1_ratio if penalty else 0.0
        self._l2 = 1.0 - self._l1 if penalty else 0.0
        if not (self._c > 0 and 0 <= self._l1 <= 1):
            raise ValueError(
                f"{penalty} needs a positive c_value and an l1_ratio from 0 to 1"
            )
        self._negligible = tolerance * min(self._c * total_weight, _LARGEST_SCALE)
        self._promised = 0.0
        self.point = self.coefs = start
        self.objective = np.inf
        self.iterations = 0
        self.done = False

    def run_on(
        self, rows: pa.RecordBatch, layout: MatrixLayout, class_weights: Sequence[float]
    ) -> None:
        """Run the fit to convergence on an in-memory batch."""
        blocks = list(iter_design_blocks(rows, layout, class_weights))
        while not self.done:
            sums = sum(
                loss.pack()
                for block in blocks
                for loss in block.log_losses(self.point[None])
            )
            self.advance(LogLoss.unpack(sums, layout.width))

    def advance(self, loss: LogLoss) -> None:
        self.iterations += 1
        point = self.point
        objective = (
            self._c * loss.value
            + self._l1 * np.abs(point).sum()
            + self._l2 * (point @ point) / 2
        )
        if self.iterations > MAX_ITERATIONS or (
            self.iterations == 1 and not np.isfinite(objective)
        ):
            raise FitError(
                f"the fit does not converge: objective {objective} in iteration {self.iterations}"
            )

        armijo_bound = (
            self.objective * (1 + _ROUNDING_NOISE)
            - _SUFFICIENT_DECREASE * self._promised
        )
        if not objective <= armijo_bound:
            self.point, self._promised = (self.coefs + point) / 2, self._promised / 2
            return

        self.coefs, self.objective = point, float(objective)
        gradient = self._c * loss.gradient + self._l2 * point
        self.point = self._step(point, gradient, loss.hessian)
        self._promised = (
            gradient @ (point - self.point)
            + self._l1 * (abs(point) - abs(self.point)).sum()
        )
        self.done = self._promised <= self._negligible or np.all(
            abs(self.point - point) <= 1e-15 * abs(point)
        )

    def _step(
        self,
        point: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray | SparseVector,
    ) -> np.ndarray:
        """Return the minimiser of the objective's quadratic model, with the step clipped to the trust region."""
        is_sparse = isinstance(hessian, SparseVector)
        diagonal = (
            hessian.at(np.arange(len(point)) * (len(point) + 1))
            if is_sparse
            else np.diag(hessian)
        )
        # Each feature's one-hot columns sum to the intercept column, so the Hessian is singular without an L2 term.
        # In that case, add a ridge just above the rounding error of a block's sums.
        ridge = (
            np.full(len(point), self._l2)
            if self._l2
            else _ROUNDING_NOISE * (self._c * diagonal + 1)
        )
        if is_sparse:
            target = SparseQuadratic(hessian, self._c, ridge).minimise(
                gradient, point, self._l1, self._negligible
            )
        elif self._l1:
            target = _minimise_lasso(
                self._c * hessian + np.diag(ridge), gradient, point, self._l1
            )
        else:
            target = point - np.linalg.solve(
                self._c * hessian + np.diag(ridge), gradient
            )
        step_ratio = abs(target - point).max() / max(
            _TRUST_RADIUS, 2 * abs(point).max()
        )
        return target if step_ratio <= 1 else point + (target - point) / step_ratio


def _minimise_lasso(
    hessian: np.ndarray, gradient: np.ndarray, origin: np.ndarray, l1: float
) -> np.ndarray:
    """Minimise the quadratic model around `origin` plus `l1` times the L1 norm, using an active-set method."""
    point = _coordinate_descent(hessian, gradient, origin, l1)
    signs = np.sign(point)
    for _ in range(50 * len(point)):
        active = np.flatnonzero(signs)
        subgradient = gradient + hessian @ (point - origin) + l1 * signs
        step = -np.linalg.solve(hessian[np.ix_(active, active)], subgradient[active])
        zero_crossings = np.flatnonzero(signs[active] * (point[active] + step) < 0)
        if zero_crossings.size:
            # Stop at the first zero crossing and remove that coefficient from the active set.
            step_sizes = -point[active[zero_crossings]] / step[zero_crossings]
            leaving_index = active[zero_crossings[step_sizes.argmin()]]
            point[active] += step_sizes.min() * step
            point[leaving_index] = signs[leaving_index] = 0.0
            continue
        point[active] += step
        inactive_gradient = np.where(
            signs == 0, gradient + hessian @ (point - origin), 0.0
        )
        entering_index = np.abs(inactive_gradient).argmax()
        if abs(inactive_gradient[entering_index]) <= l1 * (1 + 1e-7):
            break
        signs[entering_index] = -np.sign(inactive_gradient[entering_index])
    return point


def _coordinate_descent(
    hessian: np.ndarray, gradient: np.ndarray, origin: np.ndarray, l1: float
) -> np.ndarray:
    """Warm-start the active-set method. Coordinate descent finds most signs, saving a linear solve for each."""
    point = origin.copy()
    current_gradient = gradient.copy()
    for _ in range(_COORDINATE_SWEEPS):
        for column, curvature in enumerate(np.diag(hessian)):
            rho = curvature * point[column] - current_gradient[column]
            new_coef = (rho - min(max(rho, -l1), l1)) / curvature
            current_gradient += (new_coef - point[column]) * hessian[column]
            point[column] = new_coef
    return point
