"""Test the Newton solver's per-task computations against dense matrix equivalents."""

import numpy as np
import pytest
from pytest import approx

from lendspark.errors import FitError
from lendspark.learning import newton
from lendspark.learning.matrix import DesignMatrix
from lendspark.learning.newton import Block, LogLoss, NewtonFit
from lendspark.model import Penalty
from tests import brute_force as brute


def make_block(
    n_rows: int, n_numerics: int, n_codes: list[int], unknown_share: float
) -> tuple[Block, np.ndarray]:
    """Return random rows with Zipf-distributed category codes, as both a block and a dense matrix."""
    rng = np.random.default_rng(n_rows)
    numerics = np.vstack([np.ones(n_rows), rng.normal(size=(n_numerics, n_rows))])
    offsets = np.cumsum([len(numerics), *n_codes])
    code_indices = [
        offset + (rng.zipf(2, n_rows) - 1) % n for offset, n in zip(offsets, n_codes)
    ]
    indicators = np.array(code_indices, np.intp).reshape(-1, n_rows)
    indicators[rng.random(indicators.shape) < unknown_share] = 0
    dense = np.zeros((n_rows, offsets[-1]))
    np.put_along_axis(dense, indicators.T, 1.0, axis=1)
    dense[:, : len(numerics)] = numerics.T
    labels = (
        rng.random(n_rows) < brute.sigmoid(dense @ rng.normal(0, 0.4, offsets[-1]))
    ).astype(int)
    return (
        Block(
            DesignMatrix(numerics, indicators, offsets[-1]),
            labels,
            np.take([0.7, 1.9], labels),
            0.0,
        ),
        dense,
    )


@pytest.mark.parametrize(
    "n_rows, n_numerics, n_codes",
    [(1, 2, [3]), (9, 0, [1, 4]), (9, 3, []), (300, 2, [5, 90, 2])],
)
def test_sparse_products_match_dense_products(n_rows, n_numerics, n_codes):
    block, dense = make_block(n_rows, n_numerics, n_codes, unknown_share=0.2)
    coefs = np.cos(np.arange(block.matrix.width))
    weights = np.sin(np.arange(1, n_rows + 1))
    assert block.matrix.times(coefs) == approx(dense @ coefs, abs=1e-12)
    assert block.matrix.column_sums(weights) == approx(weights @ dense, abs=1e-12)
    assert block.matrix.cross_products(weights) == approx(
        (dense.T * weights) @ dense, abs=1e-12
    )
    upper_triangle = block.matrix.sparse_cross_products()(weights).at(
        np.arange(block.matrix.width**2)
    )
    assert upper_triangle == approx(
        np.triu((dense.T * weights) @ dense).ravel(), abs=1e-12
    )


def test_batched_fits_have_exact_gradients_and_hessian_error_within_5_percent():
    block, dense = make_block(2_000, 2, [4, 30], unknown_share=0.01)
    steps = np.random.default_rng(1).normal(size=(12, block.matrix.width)) * 0.015
    steps[5, -1], steps[9] = 6.0, 0.5
    points = steps.cumsum(axis=0)

    for point, loss in zip(points, block.log_losses(points), strict=True):
        probs = brute.sigmoid(dense @ point)
        exact_hessian = (dense.T * block.weights * probs * (1 - probs)) @ dense
        assert loss.gradient == approx(
            (block.weights * (probs - block.labels)) @ dense, abs=1e-9
        )
        for error in (loss.hessian - exact_hessian, exact_hessian - loss.hessian):
            assert np.linalg.eigvalsh(0.05 * exact_hessian - error).min() > -1e-9


@pytest.mark.parametrize("copies", [1, 1e4, 1e8])
@pytest.mark.parametrize(
    "penalty", [Penalty(0.05), Penalty(5.0), Penalty(0.05, 1.0), Penalty(5.0, 1.0)]
)
def test_fit_converges_in_few_iterations_regardless_of_row_count(penalty, copies):
    block, dense = make_block(10_000, 7, [4, 5, 11, 5, 5, 4, 3, 2, 2], unknown_share=0)
    fit = NewtonFit(penalty, copies * block.weights.sum(), np.zeros(block.matrix.width))
    while not fit.done:
        [loss] = block.log_losses(fit.point[None])
        fit.advance(LogLoss.unpack(copies * loss.pack(), block.matrix.width))

    weights = copies * penalty.c_value * block.weights
    reference_coefs = brute.fit_l2(
        dense, block.labels, min(copies, 1e4) * penalty.c_value * block.weights
    )
    assert fit.iterations <= 12
    assert fit.objective <= brute.objective(
        dense, block.labels, weights, reference_coefs, bool(penalty.l1_ratio)
    ) * (1 + 1e-9)


@pytest.mark.parametrize(
    "n_codes", [[4, 300, 200], [4, 900, 5, 400]], ids=["dense", "sparse"]
)
@pytest.mark.parametrize("c_value", [0.05, 5.0])
def test_l1_fit_with_many_rare_categories_satisfies_kkt_conditions(c_value, n_codes):
    block, dense = make_block(20_000, 3, n_codes, unknown_share=0)
    fit = NewtonFit(
        Penalty(c_value, 1.0), block.weights.sum(), np.full(block.matrix.width, 0.01)
    )
    while not fit.done:
        fit.advance(*block.log_losses(fit.point[None]))

    gradient = (
        c_value
        * (block.weights * (brute.sigmoid(dense @ fit.coefs) - block.labels))
        @ dense
    )
    nonzero = fit.coefs != 0
    assert gradient[nonzero] == approx(-np.sign(fit.coefs[nonzero]), abs=1e-2)
    assert abs(gradient[~nonzero]).max() <= 1 + 1e-2


@pytest.mark.parametrize("copies", [1, 1e4])
@pytest.mark.parametrize(
    "penalty",
    [Penalty(5.0), Penalty(0.05, 1.0), Penalty(5.0, 1.0), Penalty(1.0, 0.5)],
    ids=str,
)
def test_sparse_and_dense_hessians_reach_same_minimum_in_similar_iterations(
    penalty, copies, monkeypatch
):
    block, _ = make_block(10_000, 7, [4, 5, 300, 5, 5, 40, 3, 2, 2], unknown_share=0)
    block = block._replace(weights=copies * block.weights)
    fits = []
    for dense_width in (1_000, 0):
        monkeypatch.setattr(newton, "DENSE_WIDTH", dense_width)
        fits.append(
            NewtonFit(penalty, block.weights.sum(), np.zeros(block.matrix.width))
        )
        while not fits[-1].done:
            fits[-1].advance(*block.log_losses(fits[-1].point[None]))
    dense_fit, sparse_fit = fits
    assert sparse_fit.objective == approx(dense_fit.objective, rel=1e-9)
    assert sparse_fit.iterations <= dense_fit.iterations + 2


@pytest.mark.parametrize("n_codes", [[5], [1_500]])
def test_non_convergence_raises_at_any_matrix_width(n_codes, monkeypatch):
    monkeypatch.setattr(newton, "MAX_ITERATIONS", 2)
    block, _ = make_block(3_000, 2, n_codes, unknown_share=0)
    fit = NewtonFit(Penalty(5.0), block.weights.sum(), np.zeros(block.matrix.width))
    with pytest.raises(FitError, match="converge"):
        while not fit.done:
            fit.advance(*block.log_losses(fit.point[None]))
