"""Test the error bounds of sketch and bootstrap estimates, and the statistical properties of random splits."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pytest import approx

from lendspark.learning.bootstrap import auc_intervals, resample_counts
from lendspark.operators.sampling import with_folds, with_split
from lendspark.plans import evaluation, features, inputs, monitoring
from lendspark.runtime import create_local_dataframe
from tests import brute_force as brute
from tests.lender import write_tables
from tests.support import (
    AS_IF_HUGE,
    assert_same_rows,
    group_rows,
    read_records,
    settings,
)


@pytest.fixture(scope="module")
def long_runs_dir(tmp_path_factory):
    """Write runs with too many predictions for a sketch to represent exactly."""
    rng, rows = np.random.default_rng(5), []
    transforms = {
        "smooth": lambda s: s,
        "tied": lambda s: s.round(1),
        "clustered": lambda s: 0.5 + s * 1e-9,
    }
    for (run, transform), default_rate in zip(transforms.items(), (0.3, 0.5, 0.002)):
        y = (rng.random(40_000) < default_rate).astype(int)
        scores = transform(rng.beta(2 + y, 3))
        rows += [
            {"run_name": run, "y_true": label, "pd_default": score}
            for label, score in zip(y, scores)
        ]
    return write_tables(tmp_path_factory.mktemp("long"), {"predictions": rows})


@pytest.fixture(params=["odd_dir", "medium_dir", "long_runs_dir"])
def runs_dir(request):
    return request.getfixturevalue(request.param)


def test_score_percentiles(spark, runs_dir):
    runs = brute.read_runs(runs_dir)
    rows_by_run = group_rows(
        evaluation.approx_score_quantiles(spark, runs_dir), "run_name", "pct"
    )

    assert set(rows_by_run) == set(runs)
    for run, rows in rows_by_run.items():
        _, scores = runs[run]
        assert [(row.pct, row.n) for row in rows] == [
            (pct, len(scores)) for pct in (1, 5, 10, 25, 50, 75, 90, 95, 99)
        ]
        assert all(_is_near_quantile(row.score, scores, row.pct / 100) for row in rows)
        assert np.all(np.diff([row.score for row in rows]) >= 0)


def test_calibration_is_exact_given_approximate_bin_edges(spark, runs_dir):
    runs = brute.read_runs(runs_dir)
    rows_by_run = group_rows(
        evaluation.approx_calibration_curve(spark, runs_dir), "run_name", "bin_no"
    )

    assert set(rows_by_run) == set(runs)
    for run, rows in rows_by_run.items():
        (y, scores), edges = runs[run], [row.upper_edge for row in rows]
        assert edges == sorted(edges) and edges[9] == scores.max()
        assert all(_is_near_quantile(edges[k], scores, (k + 1) / 10) for k in range(9))
        for bin_no, row in enumerate(rows):
            in_bin = np.searchsorted(edges, scores) == bin_no
            means = (
                (scores[in_bin].mean(), y[in_bin].mean())
                if in_bin.any()
                else (None, None)
            )
            assert row[1:] == approx(
                (bin_no, len(y), edges[bin_no], in_bin.sum(), *means)
            )


def test_approx_auc_and_ks_are_within_tolerance(spark, runs_dir):
    runs = brute.read_runs(runs_dir)
    rows = evaluation.approx_ranking_metrics(spark, runs_dir).collect()

    assert sorted(row.run_name for row in rows) == sorted(runs)
    for row in rows:
        y, scores = runs[row.run_name]
        assert (row.n_defaults, row.n_good) == (y.sum(), len(y) - y.sum())
        if len(set(y)) == 1:
            assert row.roc_auc is None and row.ks is None
        else:
            fpr, tpr = brute.rates_at_thresholds(y, scores)
            assert (row.roc_auc, row.ks) == approx(
                (brute.auc(y, scores), (tpr - fpr).max()), abs=0.002
            )
            assert 0 <= row.roc_auc <= 1 and 0 <= row.ks <= 1


def test_compact_roc_curve(spark, runs_dir):
    runs = {
        run: run_data
        for run, run_data in brute.read_runs(runs_dir).items()
        if len(set(run_data[0])) == 2
    }
    rows_by_run = group_rows(
        evaluation.compact_roc_curve(spark, runs_dir), "run_name", "fpr_pct"
    )

    assert set(rows_by_run) == set(runs)
    for run, rows in rows_by_run.items():
        fpr, tpr = brute.rates_at_thresholds(*runs[run])
        assert [(row.fpr_pct, row.n) for row in rows] == [
            (pct, len(runs[run][0])) for pct in range(101)
        ]
        assert np.all(np.diff([row.tpr for row in rows]) >= 0) and rows[100].tpr == 1
        for row in rows:
            low, high = (
                tpr[fpr <= row.fpr_pct / 100 + margin].max(initial=0) + margin
                for margin in (-0.005, 0.005)
            )
            assert max(low, 0) <= row.tpr <= high


def test_branch_profile(spark, data_dir):
    submissions_by_branch = defaultdict(dict)
    for row in read_records(data_dir, "applications"):
        submissions_by_branch[row["branch_id"]][row["submission_id"]] = row
    rows = monitoring.approx_branch_profile(spark, data_dir).collect()

    assert len(rows) == len(submissions_by_branch)
    for row in rows:
        submissions = submissions_by_branch[row.branch_id].values()
        n_sessions = len({submission["session_id"] for submission in submissions})
        amounts = np.array(
            [submission["credit_amount"] for submission in submissions], dtype=float
        )
        amounts = amounts[np.isfinite(amounts)]
        assert (
            row.n_submissions == len(submissions)
            and abs(row.n_sessions - n_sessions) <= 0.05 * n_sessions + 2
        )
        if amounts.size:
            assert (row.min_amount, row.max_amount) == (amounts.min(), amounts.max())
            assert _is_near_quantile(row.median_amount, amounts, 0.5)
            assert _is_near_quantile(row.p95_amount, amounts, 0.95)
        else:
            assert row[3:] == (None,) * 4


def test_bootstrap_intervals_agree_with_delong(spark, runs_dir):
    runs = brute.read_runs(runs_dir)
    rows = evaluation.bootstrap_auc_interval(spark, runs_dir).collect()

    assert sorted(row.run_name for row in rows) == sorted(runs)
    for row in rows:
        y, scores = runs[row.run_name]
        positives, negatives = scores[y == 1], scores[y == 0]
        assert (row.n, row.roc_auc) == approx((len(y), brute.auc(y, scores)))
        if row.roc_auc is None:
            assert row[3:] == (None,) * 3
            continue
        assert 0 <= row.auc_low <= row.auc_high <= 1 and row.auc_se >= 0
        if min(len(positives), len(negatives)) >= 200:
            se = math.sqrt(
                sum(
                    brute.placements(a, b).var(ddof=1) / len(a)
                    for a, b in ((positives, negatives), (negatives, positives))
                )
            )
            assert row.auc_se == approx(se, rel=0.3)
            assert (row.auc_low, row.auc_high) == approx(
                (row.roc_auc - 1.96 * se, row.roc_auc + 1.96 * se), abs=se
            )


def test_resamples_depend_on_seed_but_not_partitioning(spark, odd_dir):
    predictions_df = inputs.load_valid_predictions(spark, odd_dir)
    baseline = auc_intervals(predictions_df).collect()
    with settings(spark, AS_IF_HUGE):
        assert_same_rows(auc_intervals(predictions_df.repartition(5)), baseline)
    assert sorted(auc_intervals(predictions_df, seed=7).collect()) != sorted(baseline)


@pytest.mark.parametrize("mean", [1, 2, 7, 5_000, 10**10])
def test_resampled_counts_are_poisson(mean):
    stream_seeds = np.random.default_rng(6).integers(-(2**63), 2**63, 500)
    counts = resample_counts(np.full(500, mean), stream_seeds, 200)
    assert np.all(counts[:, 0] == mean)
    assert counts[:, 1:].mean() == approx(mean, abs=0.02 * math.sqrt(mean))
    assert counts[:, 1:].var() == approx(mean, rel=0.03)


def test_holdout_is_20_percent_per_class_and_independent_of_loan_attributes(
    spark, medium_dir
):
    split_by_id = {
        row.loan_id: row
        for row in features.stratified_split(spark, medium_dir).collect()
    }

    loans = sorted(
        read_records(medium_dir, "loan_book"), key=lambda loan: loan["loan_id"]
    )
    holdout_flags = defaultdict(list)
    for position, loan in enumerate(loans):
        month = loan["opened_at"] and loan["opened_at"].date().replace(day=1)
        attributes = {
            "label": loan["target_raw"] == 2,
            "tenth": 10 * position // len(loans),
            "month": month,
        }
        for attribute in (
            *attributes.items(),
            ("branch", loan["branch_id"]),
            ("purpose", loan["purpose"]),
        ):
            holdout_flags[attribute].append(
                split_by_id[loan["loan_id"]].split_name == "holdout"
            )
    for (attribute, _), flags in holdout_flags.items():
        assert attribute != "label" or sum(flags) == round(len(flags) / 5)
        assert len(flags) < 100 or abs(np.mean(flags) - 0.2) <= 2 / math.sqrt(
            len(flags)
        )


def test_split_depends_on_seed_but_not_partitioning(spark, odd_dir):
    loans_df = inputs.load_loans(spark, odd_dir).select("loan_id", "is_default")
    baseline = sorted(with_split(loans_df, ["loan_id"]).collect())
    with settings(spark, AS_IF_HUGE):
        assert (
            sorted(with_split(loans_df.repartition(5), ["loan_id"]).collect())
            == baseline
        )
    assert sorted(with_split(loans_df, ["loan_id"], seed=43).collect()) != baseline


def test_small_classes_fill_first_folds_and_may_have_no_holdout(spark):
    df = create_local_dataframe(
        spark, [(1, 1), (2, 0), (3, 1), (4, 0), (5, 0)], "id int, is_default int"
    )
    assert [row.fold for row in sorted(with_folds(df, ["id"]).collect())] == [
        1,
        1,
        2,
        2,
        3,
    ]
    assert [
        row.is_default
        for row in with_split(df, ["id"]).filter("split_name = 'holdout'").collect()
    ] == [0]


def _is_near_quantile(value, values, quantile):
    tolerance = 0.001 * len(values) + 1
    rank = quantile * len(values)
    return (
        value in values
        and (values < value).sum() <= rank + tolerance
        and (values <= value).sum() >= rank - tolerance
    )
