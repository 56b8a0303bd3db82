"""Out-of-sample validation: out-of-fold scores, coefficient stability and yearly backtests."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping
from statistics import fmean

from pyspark.sql import DataFrame

from lendspark.functions.sql import array, is_in, literal, named_columns
from lendspark.learning.training import SELECTED_PENALTY, Fit, FitRequest, trainer_for
from lendspark.model import Penalty
from lendspark.operators import ranking
from lendspark.operators.projections import finite_double_exprs
from lendspark.operators.sampling import N_FOLDS, with_folds
from lendspark.operators.scoring import score_with_models
from lendspark.runtime import create_local_dataframe
from lendspark.schema import LOAN_FEATURES, FeatureSpec


def cross_fitted_scores(
    loans: DataFrame,
    penalty: Penalty = SELECTED_PENALTY,
    n_folds: int = N_FOLDS,
    spec: FeatureSpec = LOAN_FEATURES,
) -> DataFrame:
    """Return each loan's fold and out-of-fold probability of default (PD)."""
    folds_df, fits = _fit_cv_folds(loans, penalty, n_folds, spec)
    scored_df = _score_held_out(folds_df, fits, ["loan_id", "is_default"])
    return scored_df.selectExpr("loan_id", "cohort AS fold", "is_default", "pd_default")


def coefficient_ranges(
    loans: DataFrame,
    penalty: Penalty = SELECTED_PENALTY,
    n_folds: int = N_FOLDS,
    spec: FeatureSpec = LOAN_FEATURES,
) -> DataFrame:
    """Return each term's mean, min and max coefficient across the cross-validation fits that include it."""
    _, fits = _fit_cv_folds(loans, penalty, n_folds, spec)
    coefs_by_term = defaultdict(list)
    for fit in fits.values():
        for term, coef in fit.model.named_coefs():
            coefs_by_term[term].append(coef)
    return create_local_dataframe(
        loans.sparkSession,
        [
            (
                term,
                len(coefs),
                fmean(coefs),
                min(coefs),
                max(coefs),
                min(coefs) > 0 or max(coefs) < 0,
            )
            for term, coefs in coefs_by_term.items()
        ],
        "term string, n_fits int, mean_coef double, min_coef double, max_coef double, same_sign boolean",
    )


def yearly_backtest(
    loans: DataFrame,
    penalty: Penalty = SELECTED_PENALTY,
    spec: FeatureSpec = LOAN_FEATURES,
) -> DataFrame:
    """Evaluate each origination year with a model trained on all earlier years.

    A year is tested only if the earlier years contain both classes and a non-null value for every feature.
    """
    spark = loans.sparkSession
    cohorts_df = loans.filter("opened_at IS NOT NULL").selectExpr(
        "*", "year(opened_at) AS cohort"
    )
    loan_counts, train_years = _find_testable_years(cohorts_df, spec)
    metric_cols = ("mean_pd", "brier", "roc_auc")
    counts_schema = "test_year int, n_train bigint, n_test bigint"
    if not train_years:
        return create_local_dataframe(
            spark,
            [],
            ", ".join([counts_schema, *(f"{name} double" for name in metric_cols)]),
        )

    fits = _fit_per_holdout(
        cohorts_df.filter(f"cohort < {max(train_years)}"), train_years, penalty, spec
    )
    scored_df = _score_held_out(cohorts_df, fits, ["is_default"]).withColumnRenamed(
        "cohort", "test_year"
    )
    metrics_df = ranking.compute_performance_metrics(
        scored_df, ["test_year"], "is_default", at_most=max(loan_counts.values())
    )
    counts_df = create_local_dataframe(
        spark,
        [(year, fit.n_rows, loan_counts[year]) for year, fit in fits.items()],
        counts_schema,
    )
    return counts_df.join(metrics_df.select("test_year", *metric_cols), "test_year")


def _find_testable_years(
    cohorts_df: DataFrame, spec: FeatureSpec
) -> tuple[dict[int, int], dict[int, list[int]]]:
    """Return the loan count per year and the training years for each testable year."""
    feature_exprs = [
        *finite_double_exprs(cohorts_df, spec.numeric).values(),
        *spec.categorical,
    ]
    conditions = [
        "is_default = 0",
        "is_default = 1",
        *(f"{expr} IS NOT NULL" for expr in feature_exprs),
    ]
    seen_expr = array(f"bool_or({condition})" for condition in conditions)
    year_stats = sorted(
        cohorts_df.groupBy("cohort")
        .agg(*named_columns(n="count(*)", seen=seen_expr))
        .collect()
    )
    train_years, satisfied = {}, set()
    for position, row in enumerate(year_stats):
        if len(satisfied) == len(conditions):
            train_years[row.cohort] = [
                prior_row.cohort for prior_row in year_stats[:position]
            ]
        satisfied |= {
            index for index, is_satisfied in enumerate(row.seen) if is_satisfied
        }
    return {row.cohort: row.n for row in year_stats}, train_years


def _fit_cv_folds(
    loans: DataFrame, penalty: Penalty, n_folds: int, spec: FeatureSpec
) -> tuple[DataFrame, dict[int, Fit]]:
    folds = range(1, n_folds + 1)
    folds_df = with_folds(loans, ["loan_id"], n_folds).withColumnRenamed(
        "fold", "cohort"
    )
    train_folds = {
        holdout: [fold for fold in folds if fold != holdout] for holdout in folds
    }
    return folds_df, _fit_per_holdout(folds_df, train_folds, penalty, spec)


def _fit_per_holdout(
    df: DataFrame,
    training_sets: Mapping[int, Collection[int]],
    penalty: Penalty,
    spec: FeatureSpec,
) -> dict[int, Fit]:
    """Fit one model per held-out cohort, using its training cohorts from `training_sets`."""
    with trainer_for(df, list(training_sets.values()), spec) as trainer:
        fits = trainer.fit(
            [FitRequest(set_index, penalty) for set_index in range(len(training_sets))]
        )
    return dict(zip(training_sets, fits, strict=True))


def _score_held_out(
    df: DataFrame, fits: Mapping[int, Fit], passthrough_cols: list[str]
) -> DataFrame:
    """Score each held-out cohort in `fits` with its corresponding model."""
    model_index_expr = f"int(array_position({literal(list(fits))}, cohort)) - 1"
    models = [fit.model for fit in fits.values()]
    holdout_df = df.filter(is_in("cohort", fits))
    return score_with_models(
        holdout_df,
        models,
        ["cohort", *passthrough_cols],
        model_index_expr,
        pd_default="model_no",
    )
