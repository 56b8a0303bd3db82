"""Validate fitted models against dense single-machine fits, optimality bounds and holdout performance."""

import csv
import json
import random
from collections import defaultdict
from datetime import datetime
from operator import itemgetter
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from lendspark.errors import EmptyFeatureError, FitError, SizeLimitError
from lendspark.functions.sql import named_columns
from lendspark.learning import passes, search, training
from lendspark.learning.per_group import fit_models_per_group
from lendspark.learning.training import Trainer, fit_model
from lendspark.model import Penalty
from lendspark.operators import preprocessing, ranking
from lendspark.operators.sampling import with_split
from lendspark.operators.scoring import with_pd
from lendspark.plans import features, governance, inputs
from lendspark.plans import training as jobs
from lendspark.plans.ingestion import ingest_loan_files
from lendspark.runtime import create_local_dataframe
from lendspark.schema import LOAN_FEATURES, FeatureSpec
from lendspark.sources.loan_files import LINE_ID
from lendspark.sources.metrics_json import read_metrics
from lendspark.sources.models import load_model
from tests import brute_force as brute
from tests.lender import make_features, make_loans, write_tables
from tests.support import assert_same_rows, group_rows, read_records


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a loan book with high-cardinality purpose and job columns, giving half the loans rare categories."""
    rng = random.Random(5)
    loans = make_loans(rng, 3_000)
    for loan in loans[::2]:
        loan.update(purpose=f"P{rng.randrange(1_500)}", job=f"J{rng.randrange(200)}")
    return write_tables(tmp_path_factory.mktemp("wide"), {"loan_book": loans})


def test_l2_fit_converges_to_optimum(spark, data_dir):
    loans = read_records(data_dir, "loan_book")
    rows = jobs.fit_logistic_l2(spark, data_dir).collect()

    preprocessor = brute.Preprocessor(loans)
    y = brute.labels(loans)
    x = preprocessor.matrix(loans)
    weights = 0.05 * brute.balanced(y)
    coefs = preprocessor.vector({row.term: row.coef for row in rows})
    expected_coefs = brute.fit_l2(x, y, weights)
    assert {row.n_loans for row in rows} == {len(loans)}
    assert rows[0].objective == approx(brute.objective(x, y, weights, coefs), rel=1e-10)
    assert rows[0].objective == approx(
        brute.objective(x, y, weights, expected_coefs), rel=1e-9
    )
    assert coefs == approx(expected_coefs, abs=1e-3)


def test_l1_path_converges_with_exact_zero_coefficients(spark, data_dir):
    loans = read_records(data_dir, "loan_book")
    path = group_rows(jobs.l1_regularization_path(spark, data_dir), "c_value")

    preprocessor = brute.Preprocessor(loans)
    y = brute.labels(loans)
    x = preprocessor.matrix(loans)
    assert sorted(path) == [0.05, 0.1, 0.2, 0.5, 1, 2, 5]
    for c_value, rows in path.items():
        coefs = preprocessor.vector({row.term: row.coef for row in rows})
        weights = c_value * brute.balanced(y)
        assert rows[0].objective == approx(
            brute.objective(x, y, weights, coefs, l1=True), rel=1e-10
        )
        assert rows[0].objective == approx(
            brute.l1_lower_bound(x, y, weights, coefs), rel=1e-5
        )
        abs_gradient = np.abs(x.T @ (weights * (brute.sigmoid(x @ coefs) - y)))
        assert np.all(coefs[abs_gradient < 0.9] == 0)


def test_grid_search_scores_every_fold_and_saves_best_model(spark, data_dir, tmp_path):
    loans = read_records(data_dir, "loan_book")
    rows = jobs.grid_search_cv(spark, data_dir, str(tmp_path)).collect()

    by_key = {(row.c_value, row.l1_ratio, row.fold): row for row in rows}
    assert len(rows) == len(by_key) == 70
    for fold, (train, test) in brute.split_folds(loans).items():
        for c_value in (0.05, 5.0):
            _, scores = brute.fit_and_score(train, test, c_value)
            assert by_key[c_value, 0, fold].n_validation == len(test)
            assert by_key[c_value, 0, fold].fold_auc == approx(
                brute.auc(brute.labels(test), scores), abs=1e-6
            )
        for c_value in (0.05, 0.2):
            _, scores = brute.fit_and_score(train, test, c_value, brute.fit_l1)
            assert by_key[c_value, 1, fold].fold_auc == approx(
                brute.auc(brute.labels(test), scores), abs=2e-4
            )
    for row in rows:
        assert row.mean_auc == approx(
            np.mean(
                [by_key[row.c_value, row.l1_ratio, k].fold_auc for k in range(1, 6)]
            )
        )
    best = min(rows, key=lambda row: (-row.mean_auc, row.c_value, row.l1_ratio))
    assert [(row.c_value, row.l1_ratio) for row in rows if row.is_best] == [
        (best.c_value, best.l1_ratio)
    ] * 5
    assert load_model(spark, str(tmp_path / "model")).penalty == Penalty(
        best.c_value, best.l1_ratio
    )


def test_resumed_search_skips_completed_candidates(
    spark, odd_dir, tmp_path, monkeypatch
):
    loans_df = inputs.load_loans(spark, odd_dir)
    candidates = [Penalty(0.1, 0.0), Penalty(0.1, 1.0)]
    fitted_penalties, original_fit = [], Trainer.fit

    def interrupt_on_l1(trainer, requests):
        if requests[0].penalty.l1_ratio:
            raise KeyboardInterrupt
        return original_fit(trainer, requests)

    def record_and_fit(trainer, requests):
        fitted_penalties.extend(
            request.penalty for request in requests if request.set_no
        )
        return original_fit(trainer, requests)

    def run_search(df):
        return search.search_penalties(
            df, ["loan_id"], candidates, progress_folder=str(tmp_path)
        )

    monkeypatch.setattr(Trainer, "fit", interrupt_on_l1)
    with pytest.raises(KeyboardInterrupt):
        run_search(loans_df)
    monkeypatch.setattr(Trainer, "fit", record_and_fit)
    assert len(run_search(loans_df.repartition(3)).scores) == 10
    assert fitted_penalties == [Penalty(0.1, 1.0)] * 5
    run_search(loans_df.filter("loan_id > 0"))
    assert len(fitted_penalties) == 15, "other loans must not reuse the stored scores"


def test_search_breaks_ties_by_smallest_c_then_l2():
    candidates = [Penalty(2.0, 0.0), Penalty(1.0, 1.0), Penalty(1.0, 0.0)]
    scores = {(penalty, 1): 0.7 for penalty in candidates} | {
        (Penalty(0.1), 1): None,
        (Penalty(0.5), 1): 0.6,
    }
    assert search.select_best_candidate(scores) == Penalty(1.0, 0.0)


def test_out_of_fold_scores_and_coefficient_ranges(spark, data_dir):
    scored = {
        row.loan_id: row for row in jobs.out_of_fold_scores(spark, data_dir).collect()
    }
    coef_stats = {
        row.term: row for row in jobs.coefficient_stability(spark, data_dir).collect()
    }

    loans = read_records(data_dir, "loan_book")
    coefs_by_term = defaultdict(list)
    assert len(scored) == len(loans)
    for fold, (train, test) in brute.split_folds(loans).items():
        coefs, scores = brute.fit_and_score(train, test)
        fold_rows = [scored[loan["loan_id"]] for loan in test]
        assert {row.fold for row in fold_rows} == {fold}
        assert [row.is_default for row in fold_rows] == list(brute.labels(test))
        assert [row.pd_default for row in fold_rows] == approx(scores, rel=1e-3)
        for term, coef in coefs.items():
            coefs_by_term[term].append(coef)
    assert set(coef_stats) == set(coefs_by_term) - {"intercept"}
    for term, row in coef_stats.items():
        expected = (
            len(coefs_by_term[term]),
            np.mean(coefs_by_term[term]),
            min(coefs_by_term[term]),
            max(coefs_by_term[term]),
        )
        assert row[1:5] == approx(expected, abs=1e-3)
        assert row.same_sign == (row.min_coef > 0 or row.max_coef < 0)


def test_out_of_time_validation_trains_on_prior_years(spark, data_dir):
    dated_loans = [
        loan for loan in read_records(data_dir, "loan_book") if loan["opened_at"]
    ]
    rows = sorted(jobs.out_of_time_validation(spark, data_dir).collect())

    assert [row.test_year for row in rows] == [2022, 2023, 2024]
    for row in rows:
        train = [loan for loan in dated_loans if loan["opened_at"].year < row.test_year]
        test = [loan for loan in dated_loans if loan["opened_at"].year == row.test_year]
        y, (_, pd) = brute.labels(test), brute.fit_and_score(train, test)
        expected = (
            len(train),
            len(test),
            pd.mean(),
            np.mean((pd - y) ** 2),
            brute.auc(y, pd),
        )
        assert row[1:] == approx(expected, abs=1e-6)


def test_out_of_time_validation_skips_years_without_usable_training_data(
    spark, tmp_path
):
    loans = [loan for loan in make_loans(random.Random(2), 200) if loan["opened_at"]]
    for loan in loans:
        loan |= {2021: {"target_raw": 1, "job": None}, 2022: {"job": None}}.get(
            loan["opened_at"].year, {}
        )
    all_years_dir = write_tables(tmp_path / "all", {"loan_book": loans})
    early_years_dir = write_tables(
        tmp_path / "early",
        {"loan_book": [loan for loan in loans if loan["opened_at"].year < 2024]},
    )

    result, empty_result = (
        jobs.out_of_time_validation(spark, input_dir)
        for input_dir in (all_years_dir, early_years_dir)
    )
    assert [row.test_year for row in result.collect()] == [2024]
    assert empty_result.isEmpty() and empty_result.dtypes == result.dtypes


def test_branch_models_converge_for_every_branch_with_both_classes(spark, data_dir):
    loans = read_records(data_dir, "loan_book")
    rows_by_branch = group_rows(jobs.branch_models(spark, data_dir), "branch_id")

    preprocessor = brute.Preprocessor(loans)
    loans_by_branch = defaultdict(list)
    for loan in loans:
        loans_by_branch[loan["branch_id"]].append(loan)
    assert set(rows_by_branch) == {
        b
        for b, group in loans_by_branch.items()
        if b is not None and len(set(brute.labels(group))) == 2
    }
    for branch, rows in rows_by_branch.items():
        x = preprocessor.matrix(loans_by_branch[branch])
        y = brute.labels(loans_by_branch[branch])
        coefs = preprocessor.vector({row.term: row.coef for row in rows})
        weights = 0.05 * brute.balanced(y)
        assert rows[0].n_loans == len(y)
        assert rows[0].objective == approx(
            brute.objective(x, y, weights, coefs), rel=1e-10
        )
        assert rows[0].objective == approx(
            brute.objective(x, y, weights, brute.fit_l2(x, y, weights)), rel=1e-8
        )
        assert np.all(coefs[~x.any(axis=0)] == 0)


def test_retraining_overwrites_saved_model_and_rescores_with_it(
    spark, odd_dir, tmp_path
):
    jobs.retrain_and_rescore(spark, odd_dir, str(tmp_path), c_value=5.0, l1_ratio=1.0)
    scored = {
        row.loan_id: row
        for row in jobs.retrain_and_rescore(spark, odd_dir, str(tmp_path)).collect()
    }

    loans = read_records(odd_dir, "loan_book")
    _, expected = brute.fit_and_score(loans, loans)
    assert [scored[loan["loan_id"]].pd_default for loan in loans] == approx(
        expected, rel=1e-4
    )
    for row in scored.values():
        thresholds_reached = (row.pd_default >= 0.2) + (row.pd_default >= 0.35)
        assert (
            row.decision == ["Approve", "Manual Review", "Decline"][thresholds_reached]
        )
    assert spark.read.parquet(str(tmp_path / "scores")).count() == len(loans)


def test_training_job_exports_consistent_artifacts(spark, medium_dir, tmp_path):
    run_dir = tmp_path / "run 1+"
    (run_dir / "test_predictions.csv").mkdir(parents=True)
    for stale_file in (
        "metrics.json",
        "feature_importance.csv",
        "test_predictions.csv/part-old.csv",
    ):
        (run_dir / stale_file).write_text("left by a stopped run")
    [summary] = jobs.train_and_export(spark, medium_dir, str(run_dir)).collect()

    predictions = [
        row
        for part in (run_dir / "test_predictions.csv").glob("*.csv")
        for row in _read_csv(part)
    ]
    y = np.array([int(row["y_true"]) for row in predictions])
    pd = np.array([float(row["pd_default"]) for row in predictions])
    average_precision = np.mean([y[pd >= score].mean() for score in pd[y == 1]])
    assert (summary.n_holdout, summary.default_rate) == (len(y), approx(y.mean()))
    assert summary[-3:] == approx(
        (brute.auc(y, pd), average_precision, np.mean((pd - y) ** 2))
    )
    assert summary.roc_auc >= 0.70

    metrics = json.loads((run_dir / "metrics.json").read_text())
    curve = metrics["roc_curve"]
    assert metrics["best_params"] == {
        "model__C": summary.best_c,
        "model__l1_ratio": summary.best_l1_ratio,
    }
    assert metrics["confusion_at_thresholds"]["0.35"]["tp"] == y[pd >= 0.35].sum()
    assert curve["thresholds"][0] == np.inf and np.trapezoid(
        curve["tpr"], curve["fpr"]
    ) == approx(summary.roc_auc)
    assert (
        read_metrics(spark, str(run_dir / "metrics.json")).first().roc_curve.asDict()
        == curve
    )

    model = load_model(spark, str(run_dir / "model"))
    coefficients = _read_csv(run_dir / "feature_importance.csv")
    magnitudes = [float(row["abs_coef"]) for row in coefficients]
    assert (
        magnitudes == sorted(magnitudes, reverse=True)
        and len(magnitudes) == summary.n_terms
    )
    assert {row["feature"]: float(row["coef"]) for row in coefficients} == dict(
        model.named_coefs()
    )

    loans_df = with_split(ingest_loan_files(spark, medium_dir), LINE_ID)
    rescored_df = with_pd(loans_df.filter("split_name = 'holdout'"), model)
    assert sorted(row.pd_default for row in rescored_df.collect()) == sorted(pd)
    refit = fit_model(loans_df.filter("split_name = 'train'"), model.penalty)
    assert (refit.n_rows, len(refit.model.coefs)) == (summary.n_train, summary.n_terms)
    assert [term.center for term in refit.model.design.terms] == approx(
        [term.center for term in model.design.terms]
    )

    [model_card] = governance.model_card_report(spark, str(tmp_path)).collect()
    assert (model_card.run_name, model_card.stored_roc_auc, model_card.n) == (
        "run 1+",
        summary.roc_auc,
        summary.n_holdout,
    )
    assert model_card.tp == metrics["confusion_at_thresholds"]["0.5"]["tp"]
    assert (
        governance.top_stored_coefficients(spark, str(tmp_path), top_n=1_000).count()
        == summary.n_terms
    )
    assert [
        row.verdict
        for row in governance.audit_stored_metrics(spark, str(tmp_path)).collect()
    ] == ["agrees"] * 20


def test_challenger_outperforms_linear_model_on_nonlinearity_and_interaction(
    spark, tmp_path
):
    rng, loans = random.Random(3), []
    for loan_id in range(6_000):
        values = make_features(rng, odd_share=0.01)
        interaction = (values["housing"] == "HS1") != (
            (values["duration_months"] or 0) > 38
        )
        log_odds = -2 + 2 * interaction + 1.5 * (abs((values["age"] or 47) - 47) > 14)
        opened_at = (
            datetime(2023, 12, 31, 23, 59) if loan_id % 4 else datetime(2024, 1, 1)
        )
        target = 1 + int(rng.random() < brute.sigmoid(log_odds))
        loans.append(
            {"loan_id": loan_id, "opened_at": opened_at, **values, "target_raw": target}
        )
    train = [loan for loan in loans if loan["loan_id"] % 4]
    test = loans[::4]
    test[0]["job"] = "never seen"
    relabelled = [*reversed(train), *({**loan, "target_raw": 1} for loan in test[:50])]

    original_predictions, relabelled_predictions = (
        sorted(
            jobs.nonlinear_challenger(
                spark, write_tables(tmp_path / name, {"loan_book": rows})
            ).collect()
        )
        for name, rows in (("first", loans), ("second", relabelled))
    )
    y = brute.labels(test)
    pd = np.array([row.pd_default for row in original_predictions])
    assert [row.loan_id for row in original_predictions] == [
        loan["loan_id"] for loan in test
    ]
    assert brute.auc(y, pd) > brute.auc(y, brute.fit_and_score(train, test)[1]) + 0.1
    assert [row.pd_default for row in relabelled_predictions] == list(pd[:50])


def test_challenger_uses_all_sixty_predictive_categories(spark, tmp_path):
    rng, loans = random.Random(6), []
    for loan_id in range(16_000):
        category = rng.randrange(60)
        target = 1 + int(
            rng.random() < brute.sigmoid(-1 + (1.2 if category % 2 else -1.2))
        )
        base_fields = {
            "loan_id": loan_id,
            "opened_at": datetime(2023 if loan_id % 4 else 2024, 6, 1),
            "target_raw": target,
        }
        loans.append(
            {
                **base_fields,
                **make_features(rng, odd_share=0),
                "purpose": f"PU{category}",
            }
        )
    train = [loan for loan in loans if loan["loan_id"] % 4]
    test = loans[::4]
    rows = sorted(
        jobs.nonlinear_challenger(
            spark, write_tables(tmp_path, {"loan_book": loans})
        ).collect()
    )

    y = brute.labels(test)
    pd = np.array([row.pd_default for row in rows])
    assert (
        brute.auc(y, pd)
        >= brute.auc(y, brute.fit_and_score(train, test)[1]) - 0.01
        > 0.7
    )


def test_challenger_auc_is_comparable_to_strong_linear_baseline(spark, medium_dir):
    dated_loans = [
        loan
        for loan in sorted(
            read_records(medium_dir, "loan_book"), key=itemgetter("loan_id")
        )
        if loan["opened_at"]
    ]
    train, test = (
        [loan for loan in dated_loans if (loan["opened_at"].year >= 2024) == is_test]
        for is_test in (False, True)
    )
    rows = sorted(jobs.nonlinear_challenger(spark, medium_dir).collect())

    y = brute.labels(test)
    pd = np.array([row.pd_default for row in rows])
    assert [row.is_default for row in rows] == list(y)
    assert brute.auc(y, pd) >= brute.auc(y, brute.fit_and_score(train, test)[1]) - 0.01


def test_reject_inference_widens_log_odds_gap_between_high_and_low_risk_loans(
    spark, small_dir, tmp_path
):
    rows = jobs.reject_inference(spark, small_dir, str(tmp_path)).collect()

    loans = read_records(small_dir, "loan_book")
    preprocessor, (booked_coefs, _) = brute.Preprocessor(loans), brute.fit_and_score(
        loans, loans
    )
    assert {row.term: row.booked_coef for row in rows} == approx(booked_coefs, abs=1e-4)
    assert (
        0
        < rows[0].n_declined
        < len({row["session_id"] for row in read_records(small_dir, "applications")})
    )
    base_log_odds = preprocessor.matrix(loans) @ preprocessor.vector(booked_coefs)
    delta = preprocessor.matrix(loans) @ preprocessor.vector(
        {row.term: row.coef_change for row in rows}
    )
    assert (
        delta[base_log_odds > np.median(base_log_odds)].mean()
        > delta[base_log_odds < np.median(base_log_odds)].mean()
    )
    assert (
        brute.auc(brute.labels(loans), base_log_odds + delta)
        > brute.auc(brute.labels(loans), base_log_odds) - 0.01
    )
    assert load_model(spark, str(tmp_path / "model")).intercept == rows[0].coef


def test_high_dimensional_fits_converge_in_few_shared_passes_and_use_warm_start(
    spark, wide_dir, monkeypatch
):
    loans = read_records(wide_dir, "loan_book")
    run_pass = passes._run_pass
    pass_calls = []
    monkeypatch.setattr(
        passes, "_run_pass", lambda *args: pass_calls.append(run_pass(*args))
    )
    ridge, lasso = training.fit_models(
        inputs.load_loans(spark, wide_dir), [Penalty(5.0), Penalty(5.0, 1.0)]
    )
    assert len(pass_calls) <= 12

    preprocessor = brute.Preprocessor(loans)
    y = brute.labels(loans)
    x = preprocessor.matrix(loans)
    weights = 5.0 * brute.balanced(y)
    assert x.shape[1] > 1_024
    l2_coefs, l1_coefs = (
        preprocessor.vector(dict(fit.coefs())) for fit in (ridge, lasso)
    )
    # The L2 objective is 1-strongly convex, so the optimality gap is at most half the squared gradient norm.
    gradient = l2_coefs + x.T @ (weights * (brute.sigmoid(x @ l2_coefs) - y))
    assert ridge.objective == approx(
        brute.objective(x, y, weights, l2_coefs), rel=1e-10
    )
    assert gradient @ gradient / 2 <= 1e-6 * ridge.objective
    assert lasso.objective == approx(
        brute.objective(x, y, weights, l1_coefs, l1=True), rel=1e-10
    )
    refined_coefs = brute.fit_l1(x, y, weights, l1_coefs)
    assert lasso.objective == approx(
        brute.l1_lower_bound(x, y, weights, refined_coefs), rel=1e-5
    )

    pass_calls.clear()
    fit_model(inputs.load_loans(spark, wide_dir), Penalty(5.0, 1.0), start=lasso.model)
    assert len(pass_calls) == 1


def test_per_group_fit_matches_standalone_fit_with_high_cardinality_features(
    spark, wide_dir, either_size
):
    loans_df = inputs.load_loans(spark, wide_dir).selectExpr(
        "* EXCEPT (branch_id)", "1 AS branch_id"
    )
    group_coefs = {
        row.term: row.coef
        for row in fit_models_per_group(loans_df, "branch_id").collect()
    }
    assert group_coefs == approx(dict(fit_model(loans_df).coefs()), abs=1e-5)


def test_term_limit_counts_each_category_once_across_folds(spark, odd_dir, monkeypatch):
    loans_df = inputs.load_loans(spark, odd_dir).selectExpr(
        "*", "int(pmod(loan_id, 5)) AS cohort"
    )
    n_categories = sum(
        term.code is not None for term in preprocessing.fit_design(loans_df).terms
    )
    monkeypatch.setattr(preprocessing, "MAX_TERMS", n_categories)
    preprocessing.fit_designs(loans_df, [range(5)])
    monkeypatch.setattr(preprocessing, "MAX_TERMS", n_categories - 1)
    with pytest.raises(SizeLimitError):
        preprocessing.fit_designs(loans_df, [range(5)])


def test_scorecard_fits_on_woe_and_scores_from_points(spark, data_dir, tmp_path):
    rows = jobs.build_scorecard(spark, data_dir, str(tmp_path)).collect()
    woe_df, bins = features.information_value(spark, data_dir), [
        row[:4] for row in rows
    ]
    assert_same_rows(
        woe_df.selectExpr("feature", "bin_name", "n_good + n_defaults", "woe"), bins
    )

    loans = read_records(data_dir, "loan_book")
    scorecard = {(row.feature, row.bin_name): row for row in rows}
    woe_columns = []
    for feature in LOAN_FEATURES.features:
        bins = [loan[feature] for loan in loans]
        if feature in LOAN_FEATURES.numeric:
            edges = np.percentile(
                [value for value in bins if value is not None], range(10, 100, 10)
            ).round(6)
            bins = [
                None if value is None else str(sum(edges < value)) for value in bins
            ]
        woe_columns.append([scorecard[feature, name].woe for name in bins])
    x = np.column_stack([np.ones(len(loans)), *woe_columns])
    y = brute.labels(loans)
    expected_coefs = brute.fit_l2(x, y, 0.05 * brute.balanced(y))
    assert rows[0].objective == approx(
        brute.objective(x, y, 0.05 * brute.balanced(y), expected_coefs), rel=1e-9
    )
    scores = dict(
        spark.read.parquet(str(tmp_path / "scores"))
        .select("loan_id", "score")
        .collect()
    )
    assert [scores[loan["loan_id"]] for loan in loans] == approx(
        600 - 20 / np.log(2) * (x @ expected_coefs), abs=0.01
    )


def test_fit_is_unaffected_by_cache_eviction(spark, odd_dir, monkeypatch):
    loans_df = inputs.load_loans(spark, odd_dir)
    run_pass = passes._run_pass
    baseline = fit_model(loans_df)
    monkeypatch.setattr(
        passes, "_run_pass", lambda *args: (run_pass(*args), spark.catalog.clearCache())
    )
    assert dict(fit_model(loans_df).coefs()) == approx(dict(baseline.coefs()), abs=1e-9)


def test_tree_aggregates_partial_sums_too_large_to_collect(spark, odd_dir, monkeypatch):
    loans_df = inputs.load_loans(spark, odd_dir)
    penalties = [Penalty(0.1), Penalty(1.0, 1.0)]
    baseline_fits = training.fit_models(loans_df, penalties)
    monkeypatch.setattr(passes, "PASS_BYTES", 1)
    monkeypatch.setattr(passes, "_FAN_IN", 3)

    for fit, expected in zip(training.fit_models(loans_df, penalties), baseline_fits):
        assert fit.objective == approx(expected.objective, rel=1e-9)


@pytest.mark.parametrize(
    "spec", [LOAN_FEATURES.only_numeric(), FeatureSpec(("purpose",), ())]
)
def test_design_supports_numeric_only_or_categorical_only_features(
    spark, odd_dir, spec
):
    model = fit_model(inputs.load_loans(spark, odd_dir), spec=spec).model
    assert {term.feature for term in model.design.terms} == set(spec.features)


def test_feature_spec_supports_training_on_custom_schema(spark):
    rng = np.random.default_rng(7)
    incomes = rng.normal(size=400)
    rows = [
        (
            f"c{index}",
            np.nan if index % 20 == 0 else income,
            "ns"[index % 2],
            int(income + rng.normal() < 0),
        )
        for index, income in enumerate(incomes)
    ]
    schema = "customer_id string, income double, region string, is_default int"
    train_df = create_local_dataframe(spark, rows[:300], schema)
    holdout_df = create_local_dataframe(spark, rows[300:], schema)

    spec = FeatureSpec(features=("income", "region"), numeric=("income",))
    model = search.search_penalties(
        train_df, ["customer_id"], [Penalty(1.0, 0.5)], n_folds=2, spec=spec
    ).best.model
    scores_df = ranking.build_score_table(
        with_pd(holdout_df, model), ["region"], "is_default"
    )
    assert [
        auc > 0.7
        for _, auc in scores_df.groupBy("region")
        .agg(*named_columns(auc=ranking.ROC_AUC))
        .collect()
    ] == [True] * 2


@pytest.mark.parametrize("feature", ["age", "job"])
def test_all_null_feature_raises_error_with_feature_name(spark, tmp_path, feature):
    loans = [{**loan, feature: None} for loan in make_loans(random.Random(4), 30)]
    with pytest.raises(EmptyFeatureError, match=feature):
        jobs.fit_logistic_l2(spark, write_tables(tmp_path, {"loan_book": loans}))


def test_single_class_input_raises_fit_error(spark, odd_dir):
    with pytest.raises(FitError, match="both"):
        fit_model(inputs.load_loans(spark, odd_dir).filter("is_default = 0"))


def _read_csv(path: Path) -> list[dict]:
    with path.open(newline="") as csv_file:
        return list(csv.DictReader(csv_file))
