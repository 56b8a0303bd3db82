"""Jobs for training, selecting and validating probability of default (PD) models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.learning import reject_inference as inference
from lendspark.learning import validation
from lendspark.learning.challenger import fit_challenger
from lendspark.learning.per_group import fit_models_per_group
from lendspark.learning.scorecard import fit_scorecard, with_points
from lendspark.learning.search import search_penalties
from lendspark.learning.training import (
    C_VALUES,
    SELECTED_PENALTY,
    fit_model,
    fit_models,
)
from lendspark.model import Penalty
from lendspark.operators.sampling import DEFAULT_SEED, with_split
from lendspark.operators.scoring import with_decision, with_pd
from lendspark.plans import inputs
from lendspark.plans.ingestion import ingest_loan_files
from lendspark.runtime import (
    create_local_dataframe,
    new_scratch_path,
    create_temp_folder,
)
from lendspark.sources.files import join_path, resolve_output_path, write_table
from lendspark.sources.loan_files import LINE_ID
from lendspark.sources.models import load_model, save_model
from lendspark.sources.run_folders import MODEL_FOLDER, export_run

FIRST_TEST_YEAR = 2024


def train_and_export(
    spark: SparkSession,
    data_dir: str,
    artifacts_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Load the loan files, select and fit a model, evaluate it on a holdout set and export the run's artifacts.

    The stratified 20% holdout set is excluded from tuning and fitting. Tuning uses the same grid search as
    `grid_search_cv`. Malformed lines are skipped, or fail the job if `strict` is set.

    Overwrites `model`, `metrics.json`, `test_predictions.csv`, `feature_importance.csv` and `roc_points` in
    `artifacts_dir`. Returns one row with the split sizes, the selected penalty and the holdout metrics.
    """
    loans = with_split(
        ingest_loan_files(spark, data_dir, create_temp_folder(spark), strict),
        LINE_ID,
        seed,
    )
    best_fit = search_penalties(loans.filter("split_name = 'train'"), LINE_ID).best
    holdout = with_pd(loans.filter("split_name = 'holdout'"), best_fit.model)
    predictions = holdout.selectExpr("is_default AS y_true", "pd_default")
    metrics = export_run(
        best_fit.model,
        predictions,
        artifacts_dir or new_scratch_path(spark, "artifacts"),
    )
    penalty = best_fit.model.penalty
    split_stats = (best_fit.n_rows, metrics["n"], metrics["default_rate"])
    holdout_metrics = (metrics["roc_auc"], metrics["avg_precision"], metrics["brier"])
    return create_local_dataframe(
        spark,
        [
            (
                *split_stats,
                penalty.c_value,
                penalty.l1_ratio,
                len(best_fit.model.coefs),
                *holdout_metrics,
            )
        ],
        """n_train bigint, n_holdout bigint, default_rate double, best_c double, best_l1_ratio double,
           n_terms int, roc_auc double, avg_precision double, brier double""",
    )


def retrain_and_rescore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    c_value: float = SELECTED_PENALTY.c_value,
    l1_ratio: float = SELECTED_PENALTY.l1_ratio,
) -> DataFrame:
    """Retrain on all loans, save the model, then reload it and score the portfolio.

    This is the routine refresh between grid searches; `l1_ratio` is 0 for the L2 penalty and 1 for L1. Overwrites
    `model` and `scores`, and returns the scores: one row per loan with its PD and decision.
    """
    folder = output_dir or new_scratch_path(spark, "retrain")
    loans = inputs.load_loans(spark, data_dir)
    save_model(
        spark,
        fit_model(loans, Penalty(c_value, l1_ratio)).model,
        join_path(folder, MODEL_FOLDER),
    )
    decisions = with_decision(
        with_pd(loans, load_model(spark, join_path(folder, MODEL_FOLDER)))
    )
    return write_table(
        decisions.select("loan_id", "is_default", "pd_default", "decision"),
        join_path(folder, "scores"),
    )


def build_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bin the features, fit a weight of evidence (WoE) model, scale it to points and score every loan.

    The scale is 600 points at 1:1 odds, with 20 points to double the good/bad odds (PDO). Overwrites `scorecard`, which
    also stores the upper bin edges, and `scores`, which is computed from the saved scorecard only. Returns one row
    per feature and bin.
    """
    folder = output_dir or new_scratch_path(spark, "scorecard")
    loans = inputs.load_loans(spark, data_dir)
    scorecard = write_table(
        fit_scorecard(loans).coalesce(1), join_path(folder, "scorecard")
    )
    write_table(
        with_points(loans, scorecard).select("loan_id", "is_default", "score"),
        join_path(folder, "scores"),
    )
    return scorecard.drop("upper_edge")


def fit_logistic_l2(
    spark: SparkSession, data_dir: str, c_value: float = SELECTED_PENALTY.c_value
) -> DataFrame:
    """Fit a class-balanced, L2-regularized logistic regression on the full portfolio and return its coefficients.

    Returns one row per term and one for the intercept, which is also regularized. `objective` is the
    minimized value: the penalty plus `c_value` times the weighted log loss.
    """
    fit = fit_model(inputs.load_loans(spark, data_dir), Penalty(c_value))
    rows = [(term, coef, fit.n_rows, fit.objective) for term, coef in fit.coefs()]
    return create_local_dataframe(
        spark, rows, "term string, coef double, n_loans bigint, objective double"
    )


def l1_regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the L1-regularized model at each regularization strength to show which coefficients stay nonzero.

    Returns one row per `c_value` and term, including the intercept. A dropped term's coefficient is exactly 0.
    """
    fits = fit_models(
        inputs.load_loans(spark, data_dir),
        [Penalty(c_value, l1_ratio=1.0) for c_value in C_VALUES],
    )
    rows = [
        (fit.model.penalty.c_value, term, coef, fit.objective)
        for fit in fits
        for term, coef in fit.coefs()
    ]
    return create_local_dataframe(
        spark, rows, "c_value double, term string, coef double, objective double"
    )


def grid_search_cv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune penalty type and strength by 5-fold cross-validated ROC-AUC, and save the best model refit on all loans.

    Imputation, scaling, categorical encoding and class weights are fit on the training folds only. Returns one row per
    candidate and fold; `is_best` marks the candidate with the highest `mean_auc`.

    Writes `model` and `fold_scores`. A rerun with the same folder and loans resumes the search, fitting only the folds
    that have no saved scores.
    """
    folder = output_dir or new_scratch_path(spark, "search")
    loans = inputs.load_loans(spark, data_dir)
    result = search_penalties(
        loans, ["loan_id"], progress_folder=join_path(folder, "fold_scores")
    )
    save_model(spark, result.best.model, join_path(folder, MODEL_FOLDER))
    return result.table(spark)


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an out-of-fold PD for every loan, so that metrics are free of in-sample bias.

    Returns one row per loan with its fold, its label and the PD from the model trained on the other four folds.
    """
    return validation.cross_fitted_scores(inputs.load_loans(spark, data_dir))


def coefficient_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how coefficients vary across cross-validation folds, as a check before using them as feature importance.

    Returns one row per term with its mean, minimum and maximum over the fits that include it. If `same_sign` is false,
    even the direction of the effect is unstable.
    """
    return validation.coefficient_ranges(inputs.load_loans(spark, data_dir))


def out_of_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest yearly retraining with an expanding window: train on all prior years and test on the next.

    Unlike random folds, this captures performance loss from drift. Returns one row per year that has
    enough prior data to fit a model, with that year's mean PD, Brier score and ROC-AUC.
    """
    return validation.yearly_backtest(inputs.load_loans(spark, data_dir))


def branch_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model for each branch, using shared preprocessing.

    Shared imputation, scaling and encoding make coefficients comparable across branches. Returns one row per branch and
    term. Loans without a branch and branches with only one class are skipped.
    """
    return fit_models_per_group(inputs.load_loans(spark, data_dir), "branch_id")


def nonlinear_challenger(
    spark: SparkSession, data_dir: str, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Train a challenger model with nonlinear and interaction terms on earlier loans, and score recent loans.

    If it ranks them no better than the linear model, there is little accuracy to gain from nonlinearity. Returns one
    row per loan opened in `first_test_year` or later, with its label and PD.
    """
    loans = inputs.load_loans(spark, data_dir)
    in_test_period = f"opened_at >= TIMESTAMP_NTZ '{first_test_year:04d}-01-01'"
    challenger = fit_challenger(loans.filter(f"NOT {in_test_period}"))
    return challenger.score(loans.filter(in_test_period), ["loan_id", "is_default"])


def reject_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    odds_factor: float = inference.DECLINED_ODDS_FACTOR,
) -> DataFrame:
    """Retrain on booked loans plus declined applicants with inferred labels, and save the model.

    Returns each term's coefficient before and after augmentation. `odds_factor` scales the default odds of declined
    applicants relative to comparable booked loans; at 1, they have little effect except on the intercept.
    """
    form, champion = inputs.load_form_and_model(spark, data_dir)
    declined = inference.get_declined_applicants(
        inputs.load_applications(spark, data_dir), form, champion
    )
    loans = inputs.load_loans(spark, data_dir)
    booked_fit, augmented_fit = inference.fit_with_declined(
        loans, declined, odds_factor=odds_factor
    )
    save_model(
        spark, augmented_fit.model, resolve_output_path(spark, output_dir, MODEL_FOLDER)
    )
    n_declined = (augmented_fit.n_rows - booked_fit.n_rows) // 2
    return create_local_dataframe(
        spark,
        [
            (term, booked_coef, coef, coef - booked_coef, booked_fit.n_rows, n_declined)
            for (term, booked_coef), (_, coef) in zip(
                booked_fit.coefs(), augmented_fit.coefs(), strict=True
            )
        ],
        "term string, booked_coef double, coef double, coef_change double, n_loans bigint, n_declined bigint",
    )
