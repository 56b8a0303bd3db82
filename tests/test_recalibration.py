"""Tests for sigmoid and isotonic recalibration, branch offsets and rating grades against brute-force references."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from lendspark.learning.grading import with_grades
from lendspark.learning.recalibration import IsotonicStep, pool_adjacent_violators
from lendspark.plans import evaluation, inputs, monitoring, portfolio
from lendspark.runtime import create_local_dataframe
from lendspark.sources.models import load_model
from tests import brute_force as brute
from tests.lender import make_tables, write_tables
from tests.support import group_rows


def test_sigmoid_recalibration_minimises_objective(spark, data_dir):
    runs = brute.read_runs(data_dir)
    rows = evaluation.sigmoid_recalibration(spark, data_dir).collect()

    assert sorted(row.run_name for row in rows) == sorted(runs)
    for row in rows:
        y, scores = runs[row.run_name]
        clamped = scores.clip(0.000001, 0.999999)
        x, weights = np.column_stack(
            [np.log(clamped / (1 - clamped)), np.ones(len(y))]
        ), np.ones(len(y))
        coefs = brute.fit_l2(x, y, weights)
        brier_scores = [
            np.mean((pd - y) ** 2) for pd in (scores, brute.sigmoid(x @ coefs))
        ]
        assert row[1:] == approx(
            (len(y), *coefs, brute.objective(x, y, weights, coefs), *brier_scores),
            abs=1e-7,
        )


def test_isotonic_steps_match_least_squares_solution(spark, data_dir):
    runs = brute.read_runs(data_dir)
    steps_by_run = group_rows(
        evaluation.isotonic_recalibration(spark, data_dir), "run_name", "step_no"
    )

    assert set(steps_by_run) == set(runs)
    for run, steps in steps_by_run.items():
        y, scores = runs[run]
        assert [step.step_no for step in steps] == list(range(1, len(steps) + 1))
        assert sum(step.n for step in steps) == len(y)
        assert all(
            a.max_score < b.min_score and a.calibrated_pd < b.calibrated_pd
            for a, b in pairwise(steps)
        )
        for step in steps:
            mask = (step.min_score <= scores) & (scores <= step.max_score)
            assert step[2:] == (
                scores[mask].min(),
                scores[mask].max(),
                mask.sum(),
                y[mask].mean(),
            )
            # Splitting a step improves the fit if and only if some prefix has a lower default rate than the step.
            _, score_index = np.unique(scores[mask], return_inverse=True)
            n = np.bincount(score_index).cumsum()
            n_defaults = np.bincount(score_index, y[mask]).cumsum()
            assert np.all(n_defaults * n[-1] >= n_defaults[-1] * n)


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(1, 10**12)), min_size=1),
    st.integers(0, 20),
)
def test_partitioned_pooling_matches_single_pass(counts, split):
    steps = [
        IsotonicStep(score, score, 3 * size, thirds * size)
        for score, (thirds, size) in enumerate(counts)
    ]
    expected = pool_adjacent_violators(steps)
    assert (
        pool_adjacent_violators(
            pool_adjacent_violators(steps[:split])
            + pool_adjacent_violators(steps[split:])
        )
        == expected
    )
    assert all(
        Fraction(a.n_defaults, a.n) < Fraction(b.n_defaults, b.n)
        for a, b in pairwise(expected)
    )


def test_branch_offset_calibrates_mean_pd_to_default_rate(spark, data_dir):
    _assert_offsets_match(spark, data_dir)


def test_branch_offsets_converge_when_all_pds_are_saturated(
    spark, tmp_path, either_size
):
    tables = make_tables()
    for i, loan in enumerate(tables["loan_book"]):
        if loan["branch_id"] not in (1, 2, None):
            loan["credit_amount"] = (
                (1 + i % 5) * 4_000_000 * (-1 if loan["branch_id"] == 3 else 1)
            )
    _assert_offsets_match(spark, write_tables(tmp_path, tables))


def test_portfolio_grades_are_near_optimal(spark, data_dir):
    _assert_grades_near_optimal(portfolio.risk_grades(spark, data_dir).collect())


@pytest.mark.parametrize(
    "scores",
    [
        [0.3] * 5,
        [0.0, 1e-300, 2e-300, 1.0, 1.0],
        0.5 + np.random.default_rng(1).random(400) * 1e-7,
        np.repeat(np.linspace(0.1, 0.9, 6), 50)
        + np.random.default_rng(2).random(300) * 1e-8,
        np.random.default_rng(3).random(500) ** 40,
    ],
    ids=[
        "one value",
        "four values",
        "one tight cluster",
        "six tight clusters",
        "crowded at zero",
    ],
)
def test_grades_are_near_optimal_for_clustered_scores(spark, scores):
    scored_df = create_local_dataframe(
        spark, [(float(score),) for score in scores], "pd_default double"
    )
    _assert_grades_near_optimal(with_grades(scored_df).collect())


def _assert_offsets_match(spark, data_dir):
    log_odds = load_model(spark, data_dir).log_odds()
    loans_df = inputs.load_loans(spark, data_dir).selectExpr(
        "branch_id", "is_default", f"{log_odds} AS z"
    )
    loans_by_branch = group_rows(loans_df, "branch_id")
    rows = monitoring.branch_pd_offsets(spark, data_dir).collect()

    assert len(rows) == len(loans_by_branch)
    for row in rows:
        _, y, z = map(np.array, zip(*loans_by_branch[row.branch_id]))
        assert row[1:4] == approx((len(y), y.mean(), brute.sigmoid(z).mean()))
        if len(set(y)) == 1:
            assert row.shift is None
        else:
            assert abs(brute.sigmoid(z + row.shift).mean() - y.mean()) <= 1e-10


def _assert_grades_near_optimal(rows):
    pd, grades, grade_pd = np.array(
        sorted((row.pd_default, row.grade, row.grade_pd) for row in rows)
    ).T
    n_grades = min(7, len(set(pd)))
    assert sorted(set(grades)) == list(range(1, n_grades + 1))
    assert np.all(np.diff(grades) >= 0) and np.all(
        np.diff(grades)[np.diff(pd) == 0] == 0
    )
    assert grade_pd == approx(
        [pd[grades == grade].mean() for grade in grades], rel=1e-12
    )

    min_sse = np.full((n_grades + 1, len(pd) + 1), np.inf)
    min_sse[0, 0] = 0
    for end in range(1, len(pd) + 1):
        deltas = pd[:end][::-1] - pd[end - 1]
        segment_sse = np.cumsum(deltas**2) - np.cumsum(deltas) ** 2 / np.arange(
            1, end + 1
        )
        min_sse[1:, end] = (min_sse[:-1, :end] + segment_sse[::-1]).min(axis=1)
    assert np.sum((pd - grade_pd) ** 2) <= 1.02 * min_sse[-1, -1]
